"""Decoding of post payloads with one explicit schema.

Every landed record is parsed once with ``from_json``; nothing is inferred.
Every field is read as ``VARIANT`` and checked on its own, so a field of an
unexpected type is null and leaves the others alone. The payload is parsed as
the only element of an array, because a JSON object followed by other text
would otherwise pass. Only records that hold no object are parsed a second
time, to tell broken JSON from other valid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of a payload that are used.
PAYLOAD_FIELDS = ["id", "timestamp_ms", "lang", "text", "user", "coordinates", "place", "limit", "delete"]
POST_PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.VariantType()) for name in PAYLOAD_FIELDS])

# Reasons a landed record is not a usable post.
REASON_NULL = "null_value"
REASON_NOT_JSON = "not_json"
REASON_NOTICE = "notice"
REASON_NOT_POST = "not_post"

# Variant schemas that count as "a JSON array of numbers".
_NUMBER_ARRAY = r"^ARRAY<(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>$"
_VERTEX_ARRAY = r"^ARRAY<ARRAY<(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>>$"


def only_object(value: Column, schema: T.StructType) -> Column:
    """The JSON object that a string holds, or null if it holds anything else or more than that."""
    found = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema))
    return F.get(F.get(F.filter(F.array(found), lambda x: F.size(x) == 1), F.lit(0)), F.lit(0))


def _string_variant(v: Column) -> Column:
    """The string held by a variant, or null when it holds anything else."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _point(coordinates: Column) -> Column:
    inner = F.try_variant_get(coordinates, "$.coordinates", "variant")
    nums = F.try_variant_get(coordinates, "$.coordinates", "array<double>")
    ok = (F.schema_of_variant(inner).rlike(_NUMBER_ARRAY) & (F.size(nums) == 2)
          & F.get(nums, 0).isNotNull() & F.get(nums, 1).isNotNull())
    return F.when(ok, nums)


def _integer_variant(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def _first_ring(place: Column) -> Column:
    inner = F.try_variant_get(place, "$.bounding_box.coordinates[0]", "variant")
    return F.when(F.schema_of_variant(inner).rlike(_VERTEX_ARRAY), F.try_variant_get(inner, "$", "array<array<double>>"))


def _is_digits(s: Column) -> Column:
    return s.rlike("^[0-9]+$")


def _is_json(value: Column) -> Column:
    """Whether a string is one JSON value of any kind."""
    values = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    return values.isNotNull() & F.try_variant_get(values, "$[0]", "variant").isNotNull() & F.try_variant_get(values, "$[1]", "variant").isNull()


def parse_records(records: DataFrame) -> DataFrame:
    """Parse landed records into typed columns plus a rejection reason.

    Input columns: record_id, topic, ts, value. Output keeps them and adds
    post_id, created_at, lang, screen_name, text, point, ring, place_id,
    is_post, reason (null for posts), has_coordinates (key present and not
    null) and deleted_id (an integer ``delete.status.id``).
    """
    j = F.col("_j")
    # The parse is the costly step, so it runs exactly once per record: it
    # sits in a one-row generator, which keeps the optimizer from inlining
    # it into every filter that reads a parsed field.
    parsed = records.select("*", F.explode(F.array(only_object(F.col("value"), POST_PAYLOAD_SCHEMA))).alias("_j"))
    text = _string_variant(j["text"])
    screen_name = _string_variant(F.try_variant_get(j["user"], "$.screen_name", "variant"))
    post_id = _integer_variant(j["id"])
    is_object = j.isNotNull()
    is_post = is_object & post_id.isNotNull() & text.isNotNull() & screen_name.isNotNull()
    is_notice = is_object & (j["limit"].isNotNull() | j["delete"].isNotNull())
    reason = (
        F.when(is_post, F.lit(None).cast("string"))
        .when(F.col("value").isNull(), REASON_NULL)
        .when(j.isNull() & ~_is_json(F.col("value")), REASON_NOT_JSON)
        .when(is_notice, REASON_NOTICE)
        .otherwise(REASON_NOT_POST)
    )
    ts_ms = _string_variant(j["timestamp_ms"])
    created_at = F.when(_is_digits(ts_ms), F.timestamp_millis(ts_ms.try_cast("bigint")))
    coords = j["coordinates"]
    deleted_id = _integer_variant(F.try_variant_get(j["delete"], "$.status.id", "variant"))
    return parsed.select(
        "record_id", "topic", "ts", "value",
        is_post.alias("is_post"),
        reason.alias("reason"),
        post_id.alias("post_id"),
        created_at.alias("created_at"),
        _string_variant(j["lang"]).alias("lang"),
        screen_name.alias("screen_name"),
        text.alias("text"),
        _point(coords).alias("point"),
        _first_ring(j["place"]).alias("ring"),
        _string_variant(F.try_variant_get(j["place"], "$.id", "variant")).alias("place_id"),
        (is_object & coords.isNotNull() & ~F.is_variant_null(coords)).alias("has_coordinates"),
        F.when(is_object, deleted_id).alias("deleted_id"),
    )


POST_COLUMNS = ["record_id", "topic", "ts", "post_id", "created_at", "lang",
                "screen_name", "text", "point", "ring"]


def decoded_posts(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Post rows of ``parse_records`` output: one per post record."""
    cols = POST_COLUMNS + list(extra or [])
    return records.where(F.col("is_post")).select(*cols)


def rejected_records(records: DataFrame) -> DataFrame:
    """Rejected records of ``parse_records`` output with their reason."""
    return records.where(~F.col("is_post")).select("record_id", "topic", "ts", "reason")
