"""Mixing of sources to target weights, by a low-discrepancy schedule.

The mix is a sequence of slots that each take one block of words. Multiples of
the golden ratio, modulo one, spread over the unit interval more evenly than
random numbers. Mapped through the cumulative target shares, they name the
source of each slot, so that any stretch of the mix keeps the shares closely.
The n-th slot of a source takes its n-th block; for this, the documents of the
source are shuffled and laid end to end, once for each pass over it, and cut
where its target is reached.

Blocks have a fixed size, so the number of slots grows with the data. A source
may get a few slots less than it has blocks, a small one none at all: each
block left over joins a slot picked by its hash. Targets are thus met exactly.

Everything is expressed with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.tables import running_total, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
PASSES = 2
BLOCK = 512
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
_GOLDEN = (5 ** 0.5 - 1) / 2
_CELLS = 4096
_PART_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """Words that each source should give to the mix.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null
    last, get the weights in turn and divide ``share`` times all words by
    them. A target never exceeds ``passes`` times its source; the rest is
    divided among the others by weight. Returns source, source_size, target.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = by_source.select("source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).alias("weight"),
                               (F.sum("source_size").over(everything) * share).alias("total"))
    # Words for each unit of weight: sources fill up in the order of their limit for a unit. With the first
    # k full, the others would get (total - limits) / weights; the largest of these levels is the true one.
    limit = F.col("source_size") * passes
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.col("total") - F.coalesce(F.sum(limit).over(fuller), F.lit(0))) / left
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = PASSES,
                block: int = BLOCK) -> DataFrame:
    """What the mix takes from every document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored. A slot of the schedule takes ``block`` words. Returns doc_id, size
    (words), source_size and target of its source, taken (words, repeats
    counted), in_pass (for each pass that takes words of the document: pass,
    words, taken from its start, and the slot and start, in words of its
    source, where they begin). What is taken from a source adds up to its
    target, rounded. Null and empty texts have size 0. Repeated rows count as
    documents of their own. Reruns give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit("mix")).alias("shuffle")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, passes).withColumn("key", _key(F.col("source"))), "mix-targets")
    slots = int((targets.agg(F.sum("target")).first()[0] or 0) // block) + 1
    schedule = source_slots(targets, slots)

    parts = sizes.count() // _PART_ROWS + 1
    placed = sizes.join(F.broadcast(targets.select("key", "source_size", "target")), _key(F.col("source")) == F.col("key"))
    placed = running_total(placed.withColumn("part", F.pmod("shuffle", F.lit(parts))), ["key"], "part",
                           ["shuffle", "doc_id", "size"], "size", "before").withColumn("row", F.monotonically_increasing_id())
    placed = stored(placed, "mix-places")
    start = F.col("before") + F.col("source_size") * F.col("pass")
    stop = F.least(start + F.col("size"), F.round("target").cast("long"))
    # The part of a document in each block, joined with the slot that takes the block.
    pieces = (placed.select("row", "key", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass"), "before", "source_size", "size", "target")
              .select("row", "key", "pass", start.alias("start"), stop.alias("stop")).where("start < stop")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("stop") - 1) / block)))))
    words = F.least("stop", (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block)
    slot = F.coalesce("slot", F.pmod(F.xxhash64("key", "block"), F.lit(slots)))
    taken = (pieces.join(schedule, ["key", "block"], "left").groupBy("row", "pass")
             .agg(F.sum(words).alias("words"), F.min_by(slot, "block").alias("slot"), F.min("start").alias("start"))
             .groupBy("row").agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.struct("pass", "words", "slot", "start"))).alias("in_pass")))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"), F.coalesce("in_pass", F.array()).alias("in_pass"))


def source_slots(targets: DataFrame, slots: int) -> DataFrame:
    """The schedule: which block (from 0) of which source each slot takes.

    ``targets`` has ``key``, never null, and ``target``. Returns slot, key and block.
    """
    upto = Window.orderBy("key")
    high = F.sum("target").over(upto) / F.sum("target").over(Window.partitionBy())
    shares = (targets.where("target > 0").select("key", high.alias("high")).withColumn("low", F.lag("high", 1, 0.0).over(upto))
              .withColumn("high", F.when(F.lead("high").over(upto).isNull(), 1.0).otherwise(F.col("high"))))
    # Points find their share by the cell of a grid that they lie in, then by their exact place.
    cells = F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS)))
    point = (F.col("id") + 0.5) * _GOLDEN
    points = (targets.sparkSession.range(slots).select(F.col("id").alias("slot"), (point - F.floor(point)).alias("point"))
              .withColumn("cell", F.floor(F.col("point") * _CELLS)))
    named = (points.join(shares.withColumn("cell", cells), "cell").where("low <= point and point < high")
             .select("slot", "key", F.lit(1).alias("one"), F.floor(F.col("slot") / _CELLS).alias("part")))
    return running_total(named, ["key"], "part", ["slot"], "one", "block").select("slot", "key", "block")


def _key(source: Column) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, in its order: one row for each pass that takes the document.

    Where a pass ends inside a document, that row has the words taken, joined
    by single spaces. Rows that repeat a doc_id are each taken as often as the
    one taken most. Documents without words are left out.
    """
    taken = mix_sources(docs, **options).where("taken > 0").groupBy("doc_id").agg(F.max(F.struct("taken", "size", "in_pass")).alias("_mix"))
    each = docs.join(taken, "doc_id").select("*", F.explode("_mix.in_pass").alias("_pass"))
    cut = F.array_join(F.slice(F.split(F.regexp_replace("text", "^" + BLANKS, ""), BLANKS), 1, F.col("_pass.words").cast("int")), " ")
    text = F.when(F.col("_pass.words") < F.col("_mix.size"), cut).otherwise(F.col("text"))
    return each.withColumn("text", text).orderBy("_pass.slot", "_pass.start", "doc_id").select(docs.columns)
