"""Reading the sentiment feed written by the previous version of the job.

A message is either tuple text ``([LON, LAT], (POL, 'LABEL'))`` -- blanks
allowed between symbols, numbers in decimal notation, the label in single
quotes -- or a JSON object whose lon, lat and polarity are numbers and whose
label is a string. Anything else is left unparsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.sources.payload import only_object

_NUM = r"([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
_B = r"\s*"
TUPLE_PATTERN = (r"^\(" + _B + r"\[" + _B + _NUM + _B + "," + _B + _NUM + _B + r"\]" + _B + "," + _B
                 + r"\(" + _B + _NUM + _B + "," + _B + r"'([^']*)'" + _B + r"\)" + _B + r"\)$")

FEED_JSON_SCHEMA = T.StructType([
    T.StructField("lon", T.VariantType()),
    T.StructField("lat", T.VariantType()),
    T.StructField("polarity", T.VariantType()),
    T.StructField("label", T.VariantType()),
])

_NUMERIC = r"^(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _number(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).rlike(_NUMERIC), F.try_variant_get(v, "$", "double"))


def _string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def parse_feed(messages: DataFrame) -> DataFrame:
    """Add lon, lat, polarity, label (all null when unparsed) and ``parsed``.

    The tuple form is matched with one regular expression; only messages
    that do not match it are parsed as JSON.
    """
    value = F.col("value")
    is_tuple = F.coalesce(value.rlike(TUPLE_PATTERN), F.lit(False))
    # The one-row generator keeps the optimizer from copying the parse into every column that reads it.
    parsed = messages.select("*", F.explode(F.array(F.when(~is_tuple, only_object(value, FEED_JSON_SCHEMA)))).alias("_j"))
    j = F.col("_j")
    from_json = [_number(j["lon"]), _number(j["lat"]), _number(j["polarity"]), _string(j["label"])]
    json_ok = F.coalesce(from_json[0].isNotNull() & from_json[1].isNotNull()
                         & from_json[2].isNotNull() & from_json[3].isNotNull(), F.lit(False))
    from_tuple = [F.regexp_extract(value, TUPLE_PATTERN, i).cast("double") for i in (1, 2, 3)]
    from_tuple.append(F.regexp_extract(value, TUPLE_PATTERN, 4))
    names = ["lon", "lat", "polarity", "label"]
    cols = [F.when(is_tuple, t).when(json_ok, js).alias(n) for n, t, js in zip(names, from_tuple, from_json)]
    return parsed.select(*messages.columns, *cols, (is_tuple | json_ok).alias("parsed"))
