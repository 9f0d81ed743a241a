"""Credentials in documents, and how widely each one is shared.

A pattern cannot tell a live key from the sample key of a manual. How often
the same value turns up in the corpus can: samples are copied by many owners
into many repositories, a live credential stays with one owner. Candidates
are therefore counted over the whole corpus by the distinct repositories and
owners that hold them; only their hashes leave the task that read the text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.tables import stored

# Kinds of credentials in the order in which spans at one place are listed, each with the group
# of its pattern that holds the value and the least length of that value.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
    # Random-looking strings without a telling name; reported only if they belong to one owner.
    "random": (re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"), 0, 20),
}
MIN_BITS = 3.5
_DIGIT = re.compile("[0-9]")
_SALTS = 16

_FOUND = "array<struct<kind:string,start:int,end:int,value:long>>"


def find_secrets(docs: DataFrame, owner: str = "owner", repository: str = "repository",
                 max_owners: int = 1) -> DataFrame:
    """Credentials of every document, with the number of owners and repositories that hold each value.

    ``docs`` needs ``doc_id``, ``text`` and the two named columns; others are
    ignored. Returns doc_id and secrets, an array in text order of kind, start
    and end (code points, end exclusive), owners, repositories and live. A
    value is live if at most ``max_owners`` owners hold it. Values assigned to
    a telling name, access keys and hex strings are always listed; other
    random strings only if live. Null and empty texts have none; a null owner
    or repository counts as one more. Rows repeating a doc_id give one row.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), "text")
    found = stored(rows.mapInArrow(_scan, f"doc_id long, owner string, repository string, found {_FOUND}"), "secrets")
    each = found.select("doc_id", "owner", "repository", F.explode_outer("found").alias("s"))
    holders = (each.where("s is not null").select(F.col("s.value").alias("value"), "owner", "repository").distinct()
               .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories")))
    # A sample key may stand in a third of all documents: its rows are joined in several tasks.
    spread = holders.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    marked = (each.select("doc_id", "s", F.col("s.value").alias("value"),
                          F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).cast("int").alias("salt"))
              .join(spread, ["value", "salt"], "left"))
    secret = F.struct(
        F.col("s.start").alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), F.col("s.kind")).alias("rank"),
        F.col("s.kind").alias("kind"), F.col("s.end").alias("end"), "owners", "repositories",
        (F.col("owners") <= max_owners).alias("live"))
    listed = F.col("s").isNotNull() & ((F.col("s.kind") != "random") | (F.col("owners") <= max_owners))
    return marked.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.when(listed, secret))).alias("secrets"))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64())]))
    for batch in batches:
        found = [candidates(text.as_py() or "") for text in batch.column("text")]
        yield pa.record_batch({**{c: batch.column(c) for c in ("doc_id", "owner", "repository")}, "found": pa.array(found, kind)})


def candidates(text: str) -> list[dict]:
    """Everything in one text that looks like a credential."""
    out, taken = [], []
    for kind, (pattern, group, least) in KINDS.items():
        for m in pattern.finditer(text):
            value = m[group]
            if len(value) < least:
                continue
            if kind == "random":
                if not _DIGIT.search(value) or _bits(value) < MIN_BITS or any(a < m.end() and m.start() < b for a, b in taken):
                    continue
            else:
                taken.append(m.span())
            digest = hashlib.blake2b(value.encode(), digest_size=8).digest()
            out.append({"kind": kind, "start": m.start(), "end": m.end(), "value": int.from_bytes(digest, "big", signed=True)})
    return out


def _bits(value: str) -> float:
    """Entropy of the characters of a value, in bits for each."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
