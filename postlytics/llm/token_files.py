"""Token ids of documents in compressed binary files.

Documents are put in the order of their ids, or left in their own order, and
split into blocks. The ids of a block are compressed by Re-Pair: the most frequent pairs of neighbouring
symbols are replaced by new symbols, again and again. A block keeps the pair
and the length behind each new symbol, and where each document starts, so any
document can be decoded without the rest of its block.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlytics.llm.tables import running_total
from postlytics.llm.words import chunks, ranges, run_ends

END_ID = 2
SHARD_BYTES = 32 << 20
BLOCK_TEXT = 2 << 20
ROUNDS = 8
MIN_PAIRS = 64
MAX_RULES = 4096
_SLOTS = 1 << 18
# Texts are encoded for so many blocks at a time, which then share the search for known words.
_BLOCKS_AT_ONCE = 2
# Words whose ids a task remembers from one of these steps to the next.
_HELD = 600_000

# How byte-level tokenizers cut a text into the pieces that they encode one by one.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")

# A block of documents: where it stands, its documents, and its grammar. Symbols from base on are rules.
FORMAT = ("shard long, block long, doc_ids array<long>, n_tokens array<long>, n_symbols array<long>, total long, "
          "base int, rules binary, lengths binary, symbols binary")


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID, by_id: bool = True) -> None:
    """Encode all texts and write them to a new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is a file of the tokenizers library. Every document ends
    with ``end_id``; a null or empty text has only that. Rows that repeat a
    doc_id stand next to each other. Without ``by_id``, rows are not moved:
    each partition becomes a shard with the rows in the order they have there,
    as suits documents that have been shuffled or mixed for training.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select("doc_id", "text")
    if by_id:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        docs = docs.repartitionByRange(size // SHARD_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _encoder(definition.value)
        def blocks() -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
            for several in chunks(batches, limit=_BLOCKS_AT_ONCE * BLOCK_TEXT):
                encoded = iter(tokens([text or "" for text in several.column("text").to_pylist()]))
                # Arrow would keep the memory of this step, which nothing after it needs.
                pa.default_memory_pool().release_unused()
                for batch in chunks(iter([several]), limit=BLOCK_TEXT):
                    yield batch, [np.append(next(encoded), np.int32(end_id)) for _ in range(batch.num_rows)]

        for number, (batch, texts) in enumerate(blocks()):
            size = np.array([len(x) for x in texts])
            symbols, first, rules, base = compress(np.concatenate(texts), size)
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "block": number, "doc_ids": batch.column("doc_id").to_pylist(),
                "n_tokens": size.tolist(), "n_symbols": first.tolist(), "total": int(size.sum()), "base": base,
                "rules": rules.tobytes(), "lengths": _lengths(rules, base).tobytes(), "symbols": symbols.tobytes()}], schema=_schema())

    docs.mapInArrow(encode, FORMAT).write.parquet(path)


def _schema() -> pa.Schema:
    many = pa.list_(pa.int64())
    return pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("doc_ids", many), ("n_tokens", many), ("n_symbols", many),
                      ("total", pa.int64()), ("base", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])


def read_tokens(spark, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a folder of token files: doc_id, start (ids before it), n_tokens, ids_crc32 and, if wanted, ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = np.array(row["n_tokens"])
                ids = expand(np.frombuffer(row["symbols"], np.int32), np.frombuffer(row["rules"], np.int32).reshape(-1, 2),
                             np.frombuffer(row["lengths"], np.int64), row["base"])
                end = np.cumsum(size)
                raw = memoryview(ids.astype("<u4").tobytes())
                out = {"shard": [row["shard"]] * len(size), "block": [row["block"]] * len(size), "doc_id": row["doc_ids"],
                       "inner": end - size, "n_tokens": size,
                       "ids_crc32": [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((end - size).tolist(), end.tolist())]}
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, end), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch(out)

    blocks = spark.read.schema(FORMAT).parquet(path)
    starts = running_total(blocks.select("shard", "block", "total"), [], "shard", ["block"], "total", "before").drop("total")
    docs = blocks.mapInArrow(decode, "shard long, block long, doc_id long, inner long, n_tokens long, ids_crc32 long"
                             + ", ids array<int>" * with_ids)
    return docs.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def read_document(row: dict, number: int) -> np.ndarray:
    """Ids of one document of a block, decoding only its own symbols."""
    first = sum(row["n_symbols"][:number])
    own = np.frombuffer(row["symbols"], np.int32)[first:first + row["n_symbols"][number]]
    return expand(own, np.frombuffer(row["rules"], np.int32).reshape(-1, 2), np.frombuffer(row["lengths"], np.int64), row["base"])


def compress(ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols, their number in each document, rules (pairs of symbols) and the symbol of the first rule.

    In each round, all pairs that are frequent enough get a symbol at once; of
    two that share a slot of the table, one waits for the next round. Of pairs
    that overlap, every other one is replaced, from the left. Pairs never reach
    over the end of a document.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules = ids.astype(np.int64), []
    last = np.zeros(len(ids), bool)
    last[np.cumsum(size) - 1] = True
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pair = symbols[:-1] << 32 | symbols[1:]
        slot = _slots(pair)
        at = np.flatnonzero((np.bincount(slot, minlength=_SLOTS) >= MIN_PAIRS)[slot] & ~last[:-1])
        pair, slot = pair[at], slot[at]
        ordered = np.sort(pair)
        start, count = run_ends(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        often = count >= MIN_PAIRS
        found, count = ordered[start[often]], count[often]
        best = found[np.argsort(-count, kind="stable")[:MAX_RULES]]
        if not len(best):
            break
        # Backwards, so that the most frequent pair of a slot gets it.
        number = np.full(_SLOTS, -1, np.int32)
        number[_slots(best)[::-1]] = np.arange(len(best))[::-1]
        best = best[number[_slots(best)] == np.arange(len(best))]
        number[_slots(best)] = np.arange(len(best))
        rule = number[slot]
        same = (rule >= 0) & (best[rule] == pair)
        at, rule = at[same], rule[same]
        run, length = run_ends(np.append(True, np.diff(at) != 1)[:len(at)])
        alone = (at - np.repeat(at[run], length)) % 2 == 0
        at, rule = at[alone], rule[alone]
        symbols[at] = base + sum(map(len, rules)) + rule
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([best >> 32, best & 0xFFFFFFFF], axis=1))
    first = np.diff(np.append(-1, np.flatnonzero(last)))
    return symbols.astype(np.int32), first, np.concatenate(rules or [np.zeros((0, 2))]).astype(np.int32), base


def _slots(pair: np.ndarray) -> np.ndarray:
    return ((pair * 0x9E3779B97F4A7C1) >> 40) & (_SLOTS - 1)


def _lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule stands for; a rule uses only ids and earlier rules."""
    out: list[int] = []
    for a, b in rules.tolist():
        out.append((out[a - base] if a >= base else 1) + (out[b - base] if b >= base else 1))
    return np.array(out, np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """The ids behind a sequence of symbols."""
    start = np.cumsum(lengths) - lengths
    # The ids behind all rules, one after another: each pass puts the pairs of the rules that are left in their places.
    table = np.arange(base, base + len(rules), dtype=np.int32)
    while len(at := np.flatnonzero(table >= base)):
        pairs = rules[table[at] - base]
        at += np.arange(len(at))
        table = np.repeat(table, 1 + (table >= base))
        table[at], table[at + 1] = pairs[:, 0], pairs[:, 1]
    is_rule = symbols >= base
    if not is_rule.any():
        return symbols.astype(np.int32)
    which = np.where(is_rule, symbols - base, 0)
    size = np.where(is_rule, lengths[which], 1)
    out = np.repeat(symbols, size)
    inner = np.repeat(is_rule, size)
    out[inner] = table[ranges(start[which[is_rule]], size[is_rule])]
    return out


@lru_cache(maxsize=2)
def _encoder(definition: str):
    """The encoder of a tokenizer file's text; kept for the life of the process."""
    # Spark already runs a task on each core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


class Encoder:
    """Encodes texts with the tokenizers library, and each frequent word only once.

    A byte-level pattern always starts a new piece at a space before a visible
    character, so such a text can be encoded word by word. New words go to the
    tokenizer many at a time, with letters between their pieces that it never
    merges. Texts with longer runs of blanks or control strings, and other
    kinds of tokenizers, are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        kind = json.loads(definition)
        before, model = kind.get("pre_tokenizer") or {}, kind["model"]
        marks = [chr(_PIECE_END), chr(_WORD_END)]
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                        and not any(kind.get(x) for x in ("normalizer", "truncation", "padding")) and model.get("type") == "BPE"
                        and not any(model.get(x) for x in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
                        and sorted(token for token in model["vocab"] if marks[0] in token or marks[1] in token) == marks)
        special = [re.escape(t["content"]) for t in kind.get("added_tokens") or []]
        self.special = re.compile("|".join(special)) if special else None
        # Known words, how many ids each has, and these ids one after another.
        self.words = pa.array([], pa.binary())
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.merges = Tokenizer(self.tokenizer.model)
        self.piece_end, self.word_end = map(self.tokenizer.token_to_id, marks)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        by_word = [self._has_plain_blanks(text) for text in texts]
        encoded = iter(self._by_words([text for text, plain in zip(texts, by_word) if plain]))
        return [next(encoded) if plain else self._whole(text) for text, plain in zip(texts, by_word)]

    def _by_words(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        parts = pc.split_pattern(pa.array(texts, pa.string()).cast(pa.binary()), " ")
        bounds, words = parts.offsets.to_numpy(), parts.flatten()
        coded = words.dictionary_encode()
        used = coded.dictionary
        place = pc.index_in(used, value_set=self.words)
        new = np.flatnonzero(place.is_null().to_numpy(zero_copy_only=False))
        plain = pc.match_substring_regex(used.take(new), _PLAIN_WORD).to_numpy(zero_copy_only=False)
        new = np.append(new[plain], new[~plain])
        known, more, n_plain = len(self.words), len(new), int(plain.sum())
        # The first word of a text has no space before it.
        others = [" " + word.decode() for word in used.take(new[n_plain:]).to_pylist()] + [text.split(" ", 1)[0] for text in texts]
        new_sizes, new_ids = self._encode_words(np.append(_marked(used.take(new[:n_plain])), _cut(others)))
        sizes, ids = np.append(self.sizes, new_sizes), np.append(self.ids, new_ids)
        start = np.cumsum(sizes) - sizes
        at = place.fill_null(0).to_numpy().astype(np.int64)
        at[new] = known + np.arange(more)
        which = at[coded.indices.to_numpy()]
        which[bounds[:-1]] = known + more + np.arange(len(texts))

        if known + more > _HELD:
            self.words, self.sizes, self.ids = used, sizes[at], ids[ranges(start[at], sizes[at])]
        else:
            self.words, self.sizes = pa.concat_arrays([self.words, used.take(new)]), sizes[:known + more]
            self.ids = ids[:int(self.sizes.sum())]
        return [ids[ranges(start[which[a:b]], sizes[which[a:b]])] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def _has_plain_blanks(self, text: str) -> bool:
        return (self.by_word and not (_BLANKS.search(text) and _LONG_BLANKS.search(text))
                and not (self.special and self.special.search(text)))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def _encode_words(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all ids; ``raw`` has the bytes of the words with marks after pieces and words."""
        letters = _LETTERS[raw].tobytes().decode("utf-16-le")
        cuts = [0, *(np.flatnonzero(raw == _WORD_END)[_AT_ONCE - 1:-1:_AT_ONCE] + 1).tolist(), len(letters)]
        parts = [letters[a:b] for a, b in zip(cuts, cuts[1:])]
        # The library's results are large, so they are made for a few parts at a time.
        ids = np.concatenate([np.array(part.ids, np.int32) for i in range(0, len(parts), _AT_ONCE)
                              for part in self.merges.encode_batch_fast(parts[i:i + _AT_ONCE], add_special_tokens=False)])
        ids = ids[ids != self.piece_end]
        is_end = ids == self.word_end
        return np.diff(np.flatnonzero(is_end), prepend=-1) - 1, ids[~is_end]


def _marked(words: pa.Array) -> np.ndarray:
    """The bytes of plain words, with a space before each, marks between their pieces and a mark after each word.

    Pieces of such words end where letters, digits, line breaks and other characters meet.
    """
    if not len(words):
        return np.zeros(0, np.uint8)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), bytes([_WORD_END]) + b" ")[0]
    raw = np.concatenate([[32], np.frombuffer(joined.as_buffer(), np.uint8), [_WORD_END]]).astype(np.uint8)
    kind = _KINDS[raw]
    return np.insert(raw, np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1, _PIECE_END)


def _cut(words: list[str]) -> np.ndarray:
    """The bytes of any words with the same marks; spaces are not added."""
    text = "".join(_PIECE.join(PIECES.findall(word)) + _WORD for word in words)
    return np.frombuffer(text.encode("utf-8", "surrogateescape"), np.uint8)


def _kinds() -> np.ndarray:
    """1 for ASCII letters, 2 for digits, 3 for other visible ASCII characters, 4 for line breaks, 0 for all else."""
    kinds = np.zeros(256, np.uint8)
    kinds[10] = 4
    kinds[33:127] = 3
    kinds[48:58] = 2
    kinds[65:91] = kinds[97:123] = 1
    return kinds


def _byte_letters() -> np.ndarray:
    """Byte-level models write each byte as a letter: visible Latin-1 characters as they are, others from 256 on."""
    letters = np.arange(256, dtype="<u2")
    other = np.setdiff1d(letters, [*range(33, 127), *range(161, 173), *range(174, 256)])
    letters[other] = 256 + np.arange(len(other))
    return letters


# Two bytes that UTF-8 never uses mark where pieces and words end; in a string they are lone surrogates.
_PIECE_END, _WORD_END = 0xFE, 0xFF
_PIECE, _WORD = "\udcfe", "\udcff"
_AT_ONCE = 32
_LETTERS = _byte_letters()
_KINDS = _kinds()
# Visible ASCII characters with single line breaks between them, but no apostrophe, which may start a piece such as 'll.
_PLAIN_WORD = r"^[!-&(-~]+(\n[!-&(-~]+)*$"
_BLANKS = re.compile(r" (?:\s|\Z)")
_LONG_BLANKS = re.compile(r"\s (?:\s|\Z)")
