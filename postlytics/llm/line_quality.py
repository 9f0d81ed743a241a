"""Document quality from its lines.

Simple counts reject texts that are very short or mostly repetition. For the
rest, a linear-chain conditional random field labels each line as content or
boilerplate: a line's own features and the label of the line before it decide
together, and Viterbi decoding finds the best sequence. A document is kept if
enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.words import SliceHasher, Words, chunks, covered, mix, run_ends, text_bytes

# Labelled documents used for training, chosen by the hash of their id.
TRAINING_DOCUMENTS = 3000
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Quality counts and the verdict for every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns are ignored. The line model is
    trained on at most ``sample`` labelled documents; without labels of both
    kinds, every line counts as content. Returns doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, content_share (of
    words; 0 without words) and kept. Null and empty texts have no words and
    fail. Repeated rows are judged each.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, sample))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **verdicts(model.value, batch.column("text"))})

    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, content_share double, kept boolean")


def good_documents(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns, in a single pass over the texts.

    Each row is judged by its own text, whatever its ``doc_id``.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, sample))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(verdicts(model.value, batch.column("text"))["kept"]))

    return docs.mapInArrow(good, docs.schema)


def verdicts(model: LineModel | None, texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts and verdict for each text."""
    lines = Lines(texts)
    n_words = lines.counts["n_words"]
    failed = (n_words < MIN_WORDS) | (100 * lines.counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)
    share = _per(lines.words * decode(model, lines), lines.first) / np.maximum(1, n_words)
    return {**lines.counts, "base_failed": failed, "content_share": share, "kept": ~failed & (share >= MIN_CONTENT_SHARE)}


class Lines:
    """Lines of several texts: their features, their words, and counts for each text."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        raw, bounds = text_bytes(texts)
        breaks = np.flatnonzero(raw == 10)
        start = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
        # A break at the very end of a text starts one more, empty line there, before the next text's own.
        self.first = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
        end = np.append(start[1:], len(raw))
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(self.first))
        closed = np.ones(len(start), bool)
        closed[self.first[1:] - 1] = False
        end = end - closed
        word_at = np.searchsorted(words.start, np.append(start, len(raw)))
        word_at[-1] = len(words)
        self.words = np.diff(word_at)

        key = SliceHasher(raw)(start, end)
        again = _seen_before(key, text) & (self.words > 0)
        repeated = _in_repeated_windows(words)
        letters = (raw & 0xC0) != 0x80
        inside = words.data != 0
        chars = _per(letters, np.append(start, len(raw)))
        symbols = np.isin(raw, np.frombuffer(SYMBOLS, np.uint8))
        self.counts = {
            "n_words": words.counts.astype(np.int64),
            "word_chars": _per(letters & inside, bounds),
            "n_symbols": _per(symbols, bounds),
            "n_dup_lines": _per(again, self.first),
            "n_repeat_words": _per(repeated, words.offsets),
        }
        lines, some = np.append(start, len(raw)), np.maximum(1, chars)
        self.features = np.stack([
            np.ones(len(start)),
            np.log1p(self.words) / 4,
            _per(symbols, lines) / some,
            _per((raw >= 65) & (raw <= 90), lines) / some,
            _per((raw >= 48) & (raw <= 57), lines) / some,
            _per(raw == 33, lines) / some,
            _per(letters & inside, lines) / np.maximum(1, self.words) / 10,
            _per(repeated, word_at) / np.maximum(1, self.words),
            again.astype(float),
            (self.words == 0).astype(float),
        ], axis=1)


@dataclass
class Sample:
    """Lines for training: their features, and where each text begins."""

    features: np.ndarray
    first: np.ndarray


def _per(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the entries between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[bounds])


def _seen_before(key: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether the same key stands earlier in the same group."""
    key = mix(key + group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    out = np.zeros(len(key), bool)
    out[order[1:]] = key[order[1:]] == key[order[:-1]]
    return out


def _in_repeated_windows(words: Words) -> np.ndarray:
    """Words inside windows that a text holds twice or more."""
    n = len(words) - REPEAT_WINDOW + 1
    if n <= 0:
        return np.zeros(len(words), bool)
    key, doc = np.zeros(n, np.uint64), words.doc
    for i in range(REPEAT_WINDOW):
        key = key * np.uint64(0xA24BAED4963EE407) + words.key[i:i + n]
    at = np.flatnonzero(doc[:n] == doc[REPEAT_WINDOW - 1:])
    key = mix(key[at] + doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    _, length = run_ends(np.append(True, key[order[1:]] != key[order[:-1]])[:len(order)])
    again = at[order[np.repeat(length, length) > 1]]
    return covered(again, np.full(len(again), REPEAT_WINDOW), len(words))


@dataclass
class LineModel:
    """Weights of a chain over two labels: 0 boilerplate, 1 content."""

    features: np.ndarray
    steps: np.ndarray


def train(docs: DataFrame, labels: DataFrame, sample: int) -> LineModel | None:
    """Fit the chain to a bounded sample: lines of good documents are content, of bad ones boilerplate.

    Labels of whole documents never change from one line to the next. Parts
    of good and bad documents are therefore also joined to mixed ones, which
    teach the chain how content and boilerplate follow each other.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "quality").toArrow()
    quality = rows.column("quality").to_numpy()
    if len(np.unique(quality)) < 2:
        return None
    parts = [Lines(part.column("text")) for part in chunks(iter(rows.combine_chunks().to_batches()), limit=1 << 20)]
    first = np.cumsum([0, *(n for p in parts for n in np.diff(p.first))])
    texts = [np.arange(a, b) for a, b in zip(first[:-1], first[1:])]
    texts += _mixed([texts[i] for i in np.flatnonzero(quality == 1)], [texts[i] for i in np.flatnonzero(quality == 0)])
    line = np.concatenate(texts)
    lines = Sample(np.concatenate([p.features for p in parts])[line], np.cumsum([0, *map(len, texts)]))
    truth = np.repeat(quality, np.diff(first))[line]
    model = LineModel(np.zeros((2, lines.features.shape[1])), np.zeros((2, 2)))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.features, model.steps)]
    follows = np.ones(len(truth), bool)
    follows[lines.first[:-1]] = False
    seen = np.zeros((2, 2))
    at = np.flatnonzero(follows)
    np.add.at(seen, (truth[at - 1], truth[at]), 1)
    sure = np.eye(2)[truth]
    for step in range(1, 121):
        single, pair = _marginals(model, lines)
        slopes = ((sure - single).T @ lines.features / len(truth) - 1e-4 * model.features,
                  (seen - pair) / len(truth) - 1e-3 * model.steps)
        for weights, slope, m in zip((model.features, model.steps), slopes, moments):
            m[0] = 0.9 * m[0] + 0.1 * slope
            m[1] = 0.99 * m[1] + 0.01 * slope * slope
            weights += 0.2 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
    return model


def _mixed(good: list[np.ndarray], bad: list[np.ndarray]) -> list[np.ndarray]:
    """Lines of made-up documents, each from the halves of a good and a bad document in turn; every document takes part."""
    out = []
    for i in range(max(len(good), len(bad))):
        pair = [np.array_split(lines, 2) for lines in (good[i % len(good)], bad[i % len(bad)])]
        out.append(np.concatenate([half for halves in zip(*pair[::(-1) ** i]) for half in halves]))
    return out


def _fronts(first: np.ndarray) -> list[np.ndarray]:
    """The lines of all texts, one array for each place in the text."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    living = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    return [begin[:n] + t for t, n in enumerate(living.tolist())]


def _marginals(model: LineModel, lines: Lines | Sample) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label, and expected number of each pair of labels in sequence."""
    score = np.exp(np.clip(lines.features @ model.features.T, -30, 30))
    step = np.exp(model.steps)
    fronts = _fronts(lines.first)
    ahead, behind = np.zeros_like(score), np.ones_like(score)
    for t, at in enumerate(fronts):
        here = score[at] * (ahead[at - 1] @ step if t else 1)
        ahead[at] = here / here.sum(1, keepdims=True)
    pair = np.zeros((2, 2))
    for at in reversed(fronts[1:]):
        right = score[at] * behind[at]
        joint = ahead[at - 1][:, :, None] * step * right[:, None, :]
        pair += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        back = right @ step.T
        behind[at - 1] = back / back.sum(1, keepdims=True)
    single = ahead * behind
    return single / single.sum(1, keepdims=True), pair


def decode(model: LineModel | None, lines: Lines) -> np.ndarray:
    """The most likely label of every line (Viterbi), over all texts at once."""
    if model is None:
        return np.ones(len(lines.features), np.int64)
    score = lines.features @ model.features.T
    fronts = _fronts(lines.first)
    came = np.zeros((len(score), 2), np.int8)
    for at in fronts[1:]:
        ways = score[at - 1][:, :, None] + model.steps
        came[at] = ways.argmax(1)
        score[at] += ways.max(1)
    label = score.argmax(1)  # right for last lines; the others follow from the line after them
    for at in reversed(fronts[1:]):
        label[at - 1] = came[at, label[at]]
    return label
