"""Language-model scores from word classes (a Brown class bigram model).

The probability of a word is that of its class after the previous word's
class, times that of the word within its class. Both are learned from the
whole training text:

1. Words are counted in buckets of their hash. Each task adds up its own words
   first, so a frequent word costs one entry a task.
2. The most frequent words, and groups of other words with the same ending,
   are the units of clustering. Counts of neighbouring units form one matrix
   of fixed size, added up over all tasks.
3. Exchange clustering moves single units between classes as long as that
   makes the training text more likely.
4. Every other word seen often enough then joins the class where it adds most
   to the same likelihood, given the classes before and after it. Only words
   seen less often stay with their ending.
5. For scoring, frequent words have their counts at hand in every task. Other
   words go to their bucket, which returns sums for the documents of each
   piece of the input; these meet the sums that the piece's task has made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.tables import stored
from postlytics.llm.words import LOWER, Words, chunks, run_ends

SMOOTHING = 0.1
CLASSES = 64
SWEEPS = 8
UNIT_WORDS = 1024
ENDINGS = 256
UNITS = UNIT_WORDS + ENDINGS
# A word seen so often has a class of its own, and not its ending's.
MIN_SEEN = 100
# These words are known to every task, and so are all that make up more than this share of the training text.
FREQUENT_SHARE = 1 / (1 << 20)
BUCKET_BYTES = 16 << 20
_HELD_WORDS = 1_500_000
_END = np.uint64(0)  # a text's end, as a word

_SUMS = {"doc_id": np.int64, "n_tokens": np.int64, "n_known": np.float64, "log_count": np.float64, "log_class": np.float64}


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under the class model and under single-word counts.

    ``docs`` needs ``doc_id`` and ``text``; the model learns from the rows
    where ``training`` is true. A-Z count as a-z; each text has its words and
    one end. Returns doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (from word counts alone) and score. Null and
    empty texts have only an end. Repeated rows are scored each. Without
    training rows, every token is unknown. Words are told apart by 56 bits of
    their hash and 8 of their ending.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    learned = docs.where("training")
    counts = stored(learned.mapInArrow(_count(buckets, lambda texts: _tokens(texts)[0]), "bucket long, keys binary, counts binary")
                    .groupBy("bucket").applyInArrow(_add_up, "bucket long, n long, keys binary, counts binary, endings binary"),
                    "word-counts")
    known = spark.sparkContext.broadcast(_frequent(counts))
    model = spark.sparkContext.broadcast(_model(learned, buckets, known))
    parts = (docs.mapInArrow(_score(buckets, known, model), "bucket long, piece long, packed binary").groupBy("bucket")
             .cogroup(counts.select("bucket", "keys", "counts").groupBy("bucket"))
             .applyInArrow(_look_up, "piece long, packed binary, is_whole boolean"))
    total, distinct = known.value["tokens"], known.value["distinct"]
    each = float(np.log10(total + SMOOTHING * (distinct + 1)))
    sums = parts.groupBy("piece").applyInArrow(
        _finish, "doc_id long, n_tokens long, n_known long, log_count double, log_class double")
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_count") - F.col("n_tokens") * each).alias("base_score"),
        (F.col("log_count") + F.col("log_class")).alias("score"))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words with an end after each text, and where each text begins."""
    words = Words(texts, LOWER)
    last = words.data[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.uint64)
    ending = ((last * np.uint64(157) + before * np.uint64(31)) % np.uint64(ENDINGS)).astype(np.uint64)
    keys = np.insert((words.key & ~np.uint64(ENDINGS - 1)) | ending, words.offsets[1:], _END)
    return keys, words.offsets + np.arange(len(words.offsets))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with its counts added up."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first, _ = run_ends(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys of each bucket."""
    bucket = (keys >> np.uint64(8)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    first, size = run_ends(np.append(True, np.diff(bucket[order]) != 0)[:len(order)])
    for a, n in zip(first.tolist(), size.tolist()):
        yield int(bucket[order[a]]), order[a:a + n]


def _count(buckets: int, keys_of: Callable[[pa.Array], np.ndarray]):
    """Counts of all keys that ``keys_of`` finds in the texts, by bucket."""

    def rows(keys, counts) -> pa.RecordBatch:
        parts = [(b, keys[at].tobytes(), counts[at].tobytes()) for b, at in _by_bucket(keys, buckets)]
        return pa.record_batch({"bucket": pa.array([p[0] for p in parts], pa.int64()), "keys": pa.array([p[1] for p in parts], pa.binary()),
                                "counts": pa.array([p[2] for p in parts], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in chunks(batches):
            new = keys_of(batch.column("text"))
            new, n = _summed(new, np.ones(len(new), np.int64))
            keys, counts = _summed(np.concatenate([keys, new]), np.concatenate([counts, n]))
            if len(keys) > _HELD_WORDS:
                yield rows(keys, counts)
                keys, counts = keys[:0], counts[:0]
        yield rows(keys, counts)

    return count


def _add_up(table: pa.Table) -> pa.Table:
    keys, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("keys", np.uint64), ("counts", np.int64)))
    keys, counts = _summed(keys, counts)
    endings = np.bincount((keys % np.uint64(ENDINGS)).astype(np.int64), minlength=ENDINGS)
    return pa.table({"bucket": table.column("bucket")[:1], "n": pa.array([counts.sum()], pa.int64()), "keys": pa.array([keys.tobytes()], pa.binary()),
                     "counts": pa.array([counts.tobytes()], pa.binary()), "endings": pa.array([endings.tobytes()], pa.binary())})


def _frequent(counts: DataFrame) -> dict:
    """Totals, and the frequent words with their counts and units.

    Units from UNITS on are words that get their class after the clustering.
    """
    # ENDINGS numbers a bucket: how many distinct words have each ending.
    def add_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENDINGS, np.int64)
        tokens = 0
        for batch in batches:
            total += sum(np.frombuffer(x, np.int64) for x in batch.column("endings").to_pylist())
            tokens += sum(batch.column("n").to_pylist())
        yield pa.record_batch({"ending": np.arange(ENDINGS), "words": total, "n": np.where(np.arange(ENDINGS), 0, tokens)})

    sums = (counts.select("n", "endings").mapInArrow(add_endings, "ending long, words long, n long")
            .groupBy("ending").agg(F.sum("words").alias("words"), F.sum("n").alias("n")).orderBy("ending").toArrow())
    distinct = np.zeros(ENDINGS, np.int64)
    distinct[sums.column("ending").to_numpy()] = sums.column("words").to_numpy()
    tokens = int(sum(sums.column("n").to_pylist()))
    least = max(2, min(tokens * FREQUENT_SHARE, MIN_SEEN))

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                keys, n = np.frombuffer(keys, np.uint64), np.frombuffer(n, np.int64)
                chosen = (n >= least) | (keys == _END)
                yield pa.record_batch({"key": keys[chosen].view(np.int64), "n": n[chosen]})

    found = counts.select("keys", "counts").mapInArrow(often, "key long, n long").toArrow()
    keys, n = found.column("key").to_numpy().view(np.uint64), found.column("n").to_numpy()
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    units = UNIT_WORDS + (keys % np.uint64(ENDINGS)).astype(np.int64)
    top = np.lexsort((keys, -n, keys != _END))[:UNIT_WORDS]
    later = n >= MIN_SEEN
    later[top] = False
    units[later] = UNITS + np.arange(later.sum())
    units[top] = np.arange(len(top))
    return {"keys": keys, "counts": n, "units": units, "tokens": tokens, "distinct": int(distinct.sum()), "endings": distinct}


def _units(keys: np.ndarray, known: dict) -> tuple[np.ndarray, np.ndarray]:
    """Unit of each token, and its count if it is frequent (else 0)."""
    units = UNIT_WORDS + (keys % np.uint64(ENDINGS)).astype(np.int64)
    if not len(known["keys"]):
        return np.where(keys == _END, 0, units), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known["keys"], keys), len(known["keys"]) - 1)
    found = known["keys"][at] == keys
    return np.where(found, known["units"][at], units), np.where(found, known["counts"][at], 0)


def _model(learned: DataFrame, buckets: int, known) -> dict:
    """Class of each unit, and log10 probabilities of class steps without the words' own counts."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(UNITS * UNITS, np.int64)
        for batch in chunks(batches):
            keys, first = _tokens(batch.column("text"))
            units, _ = _units(keys, known.value)
            units = np.where(units < UNITS, units, UNIT_WORDS + (keys % np.uint64(ENDINGS)).astype(np.int64))
            code, n = np.unique(_previous(units) * UNITS + units, return_counts=True)
            seen[code] += n
        seen = seen.reshape(UNITS, UNITS)
        for unit in np.flatnonzero(seen.any(1)).tolist():
            yield pa.record_batch({"unit": [unit], "after": pa.array([pa.compress(seen[unit].tobytes(), codec="zstd", asbytes=True)], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        rows = sum(np.frombuffer(pa.decompress(x, UNITS * 8, codec="zstd", asbytes=True), np.int64) for x in table.column("after").to_pylist())
        return pa.table({"unit": table.column("unit")[:1], "after": pa.array([rows.tobytes()], pa.binary())})

    found = (learned.select("text").mapInArrow(pairs, "unit long, after binary")
             .groupBy("unit").applyInArrow(add, "unit long, after binary").toArrow())
    follow = np.zeros((UNITS, UNITS))
    for unit, after in zip(found.column("unit").to_pylist(), found.column("after").to_pylist()):
        follow[unit] = np.frombuffer(after, np.int64)
    of = exchange_clusters(follow, CLASSES)
    steps = np.zeros((CLASSES, CLASSES))
    np.add.at(steps, (of[:, None], of[None, :]), follow)
    ending = UNIT_WORDS + (known.value["keys"] % np.uint64(ENDINGS)).astype(np.int64)
    later = known.value["units"] >= UNITS
    if later.any():
        of = _place_words(learned, buckets, known, np.concatenate([of, of[ending[later]]]), steps)
        steps = _class_steps(learned, known, of)
    # Distinct words of each unit: one for a word with a class of its own, and the others with an ending.
    words = np.zeros(len(of))
    words[UNIT_WORDS:UNITS] = known.value["endings"]
    own = later | (known.value["units"] < UNIT_WORDS)
    words[known.value["units"][own]] = 1
    words[UNIT_WORDS:UNITS] -= np.bincount(ending[own] - UNIT_WORDS, minlength=ENDINGS)
    size = steps.sum(0) + SMOOTHING * (np.bincount(of, words, CLASSES) + 1)
    step = (steps + SMOOTHING) / (steps.sum(1, keepdims=True) + SMOOTHING * CLASSES)
    return {"of": of, "log": np.log10(step) - np.log10(size)[None, :]}


def _place_words(learned: DataFrame, buckets: int, known, of: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Classes of all units, after each word from UNITS on has moved to where it makes the text most likely."""
    classes = learned.sparkSession.sparkContext.broadcast(of)

    def neighbours(texts: pa.Array) -> np.ndarray:
        """Word and, in the last byte, the class after it, CLASSES + the class before it, or 2 * CLASSES if it follows itself."""
        units, _ = _units(_tokens(texts)[0], known.value)
        before = _previous(units)
        same = units == before
        here, there = units >= UNITS, (before >= UNITS) & ~same
        slot = np.where(same, 2 * CLASSES, CLASSES + classes.value[before])
        return np.concatenate([((units - UNITS) << 8 | slot)[here], ((before - UNITS) << 8 | classes.value[units])[there]]).astype(np.uint64)

    def choose(table: pa.Table) -> pa.Table:
        codes, n = _summed(*(np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("keys", np.uint64), ("counts", np.int64))))
        words, row = np.unique((codes >> np.uint64(8)).astype(np.int64), return_inverse=True)
        chosen = np.zeros(len(words), np.int64)
        first = np.searchsorted(row, np.arange(len(words) + 1))
        for i, word in enumerate(words.tolist()):
            at = slice(first[i], first[i + 1])
            seen = np.bincount((codes[at] & np.uint64(255)).astype(np.int64), n[at], 2 * CLASSES + 1)
            after, before, own = seen[:CLASSES], seen[CLASSES:-1], seen[-1]
            old = classes.value[UNITS + word]
            between = steps.copy()
            _add_unit(between, old, -after, -before, -own)
            gain = _gains(between, after, before, own)
            chosen[i] = gain.argmax() if gain.max() > gain[old] + 1e-9 else old
        return pa.table({"word": words, "class": chosen})

    found = (learned.select("text").mapInArrow(_count(buckets, neighbours), "bucket long, keys binary, counts binary")
             .groupBy("bucket").applyInArrow(choose, "word long, class long").toArrow())
    of = of.copy()
    of[UNITS + found.column("word").to_numpy()] = found.column("class").to_numpy()
    return of


def _class_steps(learned: DataFrame, known, of: np.ndarray) -> np.ndarray:
    """How often each class follows each other in the training text."""
    classes = learned.sparkSession.sparkContext.broadcast(of)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in chunks(batches):
            units, _ = _units(_tokens(batch.column("text"))[0], known.value)
            seen += np.bincount(classes.value[_previous(units)] * CLASSES + classes.value[units], minlength=CLASSES * CLASSES)
        yield pa.record_batch({"step": np.flatnonzero(seen), "n": seen[seen > 0]})

    found = learned.select("text").mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toArrow()
    steps = np.zeros(CLASSES * CLASSES)
    steps[found.column("step").to_numpy()] = found.column("n").to_numpy()
    return steps.reshape(CLASSES, CLASSES)


def _previous(units: np.ndarray) -> np.ndarray:
    """The unit before each token; a text's end (unit 0) also stands before its first word."""
    return np.concatenate([[0], units[:-1]])


def exchange_clusters(follow: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of units, given how often unit j follows unit i, that make the sequence likely.

    Starts with units dealt out by frequency; then each unit in turn moves to
    the class where it adds most to the log likelihood, until none moves.
    """
    order = np.argsort(-follow.sum(0), kind="stable")
    of = np.zeros(len(follow), np.int64)
    of[order] = np.arange(len(follow)) % classes
    member = np.eye(classes)[of]
    between = member.T @ follow @ member
    live = order[(follow.sum(0) + follow.sum(1))[order] > 0]
    for _ in range(sweeps):
        moved = 0
        for unit in live.tolist():
            old, own = of[unit], follow[unit, unit]
            member[unit, old] = 0
            after, before = follow[unit] @ member, follow[:, unit] @ member
            _add_unit(between, old, -after, -before, -own)
            gain = _gains(between, after, before, own)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            moved += new != old
            of[unit] = new
            member[unit, new] = 1
            _add_unit(between, new, after, before, own)
        if not moved:
            break
    return of


def _add_unit(between: np.ndarray, at: int, after: np.ndarray, before: np.ndarray, own: float) -> None:
    """Add a unit's neighbours to the steps between classes, as a member of class ``at``."""
    between[at] += after
    between[:, at] += before
    between[at, at] += own


def _gains(between: np.ndarray, after: np.ndarray, before: np.ndarray, own: float) -> np.ndarray:
    """What a unit adds to the log likelihood in each class, given the classes after and before it and how often it follows itself."""
    def f(x):
        return x * np.log(np.maximum(x, 1))

    diagonal = np.diag(between)
    rows = (f(between + after) - f(between)).sum(1) - f(diagonal + after) + f(diagonal)
    columns = (f(between + before[:, None]) - f(between)).sum(0) - f(diagonal + before) + f(diagonal)
    left, right = between.sum(1), between.sum(0)
    return (rows + columns + f(diagonal + after + before + own) - f(diagonal)
            - f(left + after.sum() + before + own) + f(left) - f(right + before.sum() + after + own) + f(right))


def _score(buckets: int, known, model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = _task_number() << 32
        for batch in chunks(batches):
            keys, first = _tokens(batch.column("text"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            doc = np.repeat(np.arange(len(ids)), np.diff(first))
            units, count = _units(keys, known.value)
            of = model.value["of"][units]
            steps = model.value["log"][_previous(of), of]
            steps[first[:-1]] = model.value["log"][model.value["of"][0], of[first[:-1]]]
            here = count > 0
            unknown_end = (keys == _END) & ~here  # without training rows
            logs = np.where(here | unknown_end, np.log10(count + SMOOTHING), 0)
            # Sums that need no bucket take a key of their own, below zero.
            out = [(-1 - piece, _packed(ids, np.diff(first), *(np.bincount(doc, x, len(ids)) for x in (here, logs, steps))))]
            rare = np.flatnonzero(~here & ~unknown_end)
            out += [(bucket, _packed(keys[rare[at]], doc[rare[at]])) for bucket, at in _by_bucket(keys[rare], buckets)]
            yield pa.record_batch({"bucket": pa.array([b for b, _ in out], pa.int64()), "piece": np.full(len(out), piece),
                                   "packed": pa.array([p for _, p in out], pa.binary())})
            piece += 1

    return score


def _task_number() -> int:
    """Number of the partition that runs here, the same if the task runs again."""
    return TaskContext.get().partitionId()


def _packed(*columns: np.ndarray) -> bytes:
    return np.int64(len(columns[0])).tobytes() + pa.compress(b"".join(c.tobytes() for c in columns), codec="zstd", asbytes=True)


def _unpacked(row: bytes, kinds: list) -> list[np.ndarray]:
    n = int(np.frombuffer(row, np.int64, 1)[0])
    data = pa.decompress(row[8:], 8 * n * len(kinds), codec="zstd", asbytes=True)
    return [np.frombuffer(data, kind, n, 8 * n * i) for i, kind in enumerate(kinds)]


def _look_up(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """For each piece that asks, sums over the words of one bucket for its documents; whole sums pass through."""
    whole = asked.num_rows > 0 and asked.column("bucket")[0].as_py() < 0
    rows = asked.column("packed").to_pylist()
    if counts.num_rows and not whole:
        words, seen = (np.frombuffer(counts.column(c)[0].as_py(), kind) for c, kind in (("keys", np.uint64), ("counts", np.int64)))
    for i, row in enumerate(rows if not whole else []):
        keys, doc = _unpacked(row, [np.uint64, np.int64])
        n = np.zeros(len(keys), np.int64)
        if counts.num_rows:
            at = np.minimum(np.searchsorted(words, keys), len(words) - 1)
            n = np.where(words[at] == keys, seen[at], 0)
        docs, place = np.unique(doc, return_inverse=True)
        rows[i] = _packed(docs, np.bincount(place, n > 0, len(docs)), np.bincount(place, np.log10(n + SMOOTHING), len(docs)))
    return pa.table({"piece": asked.column("piece").cast(pa.int64()), "packed": pa.array(rows, pa.binary()),
                     "is_whole": pa.array([whole] * len(rows), pa.bool_())})


def _finish(table: pa.Table) -> pa.Table:
    """One row for each document of a piece."""
    whole = table.column("is_whole").to_pylist()
    rows = table.column("packed").to_pylist()
    sums = dict(zip(_SUMS, _unpacked(rows[whole.index(True)], list(_SUMS.values()))))
    known, logs = sums["n_known"].copy(), sums["log_count"].copy()
    for is_whole, row in zip(whole, rows):
        if not is_whole:
            doc, n, log = _unpacked(row, [np.int64, np.float64, np.float64])
            known[doc] += n
            logs[doc] += log
    return pa.table({**sums, "n_known": known.astype(np.int64), "log_count": logs})
