"""Token ids of texts under a SentencePiece model with merged pieces, and back.

Such a model joins neighbouring pieces step by step, always the pair with the
best score. The result can be read from a table instead: the tokens of every
prefix of a text end in one token that is certain. An automaton finds the
tokens that could end at each place. Of these, the last token of the prefix is
the one that fits the last token of the prefix before it, that is, the two stay
apart when they are joined on their own. From the end of the table, the
tokens are then read backwards.

Words are independent of each other if no piece goes on after a blank, so each
task keeps the ids of words it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from postlytics.llm.words import chunks

BLANK = "▁"
# Words whose ids a task remembers, and pairs of tokens of which it knows whether they fit.
_HELD = 700_000
_PAIRS = 2_000_000
_START = -1
# Stands between words; in no piece.
_STOP = "\0"
_WORDS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """The ids of every text and the text that they stand for.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``model``
    is the file of a SentencePiece model of kind BPE. Returns doc_id, ids (with
    the end id at last) and text, what the library decodes from the ids. Null
    and empty texts have the end id only; repeated rows give a row each.
    """
    with open(model, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.array([encoder.processor.eos_id()], np.int32).tobytes()
        for batch in chunks(batches):
            packed = [ids + end for ids in encoder([text or "" for text in batch.column("text").to_pylist()])]
            bounds = np.cumsum([0, *map(len, packed)]) // 4
            ids = np.frombuffer(b"".join(packed), np.int32)
            texts = [encoder.processor.decode(ids[a:b].tolist(), num_threads=1) for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                                   "text": pa.array(texts, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>, text string")


@lru_cache(maxsize=2)
def _encoder(definition: bytes) -> PieceEncoder:
    return PieceEncoder(definition)


class PieceEncoder:
    """Ids of texts under a BPE model, without control pieces."""

    def __init__(self, definition: bytes):
        self.processor = SentencePieceProcessor(model_proto=definition)
        p = self.processor
        number = {p.id_to_piece(i): i for i in range(len(p)) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))}
        self.score = {piece: p.get_score(i) for piece, i in number.items()}
        # A character that only occurs inside pieces is a token as well, written as bytes.
        alone = sorted(set("".join(number)) - number.keys())
        last_join = {piece: self._last_join(piece) for piece in [*number, *alone]}
        # A piece that does not come out of joining its own characters never is a token.
        self.tokens = [piece for piece, parts in last_join.items() if parts or len(piece) == 1]
        self.ids = [np.array([number[x]] if x in number else self._bytes(x), np.int32).tobytes() for x in self.tokens]
        self.ends = [self._edge(token, last_join, 1) for token in self.tokens]
        self.begins = [self._edge(token, last_join, 0) for token in self.tokens]
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(self.tokens):
            self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.other = re.compile("[^" + "".join(map(re.escape, sorted(x for x in self.tokens if len(x) == 1))) + "]")
        # Texts are cut before blanks if no token goes on after one, and their words once more after letters, before marks.
        beside = {pair for token in self.tokens for pair in zip(token, token[1:])}
        self.by_word = not any(b == BLANK != a for a, b in beside)
        marks = re.escape("".join(sorted(set(punctuation) - {b for a, b in beside if a.isalpha()})))
        self.part = re.compile(f".(?:[^{marks}]+|(?<![^\\W\\d_])[{marks}])*" if marks else ".+", re.DOTALL)
        self.words: dict[str, bytes] = {}
        self.fits: list[dict[int, bool]] = []
        self.pairs = _PAIRS

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        normal = map(self.processor.normalize, texts)
        parts = [_WORDS.findall(text) if self.by_word else [text] for text in normal]
        used = set(chain.from_iterable(parts))
        if len(self.words) > _HELD:
            self.words = {word: self.words[word] for word in used & self.words.keys()}
        new = [(word, self.part.findall(word)) for word in used.difference(self.words)]
        pieces = list(set(chain.from_iterable(inner for _, inner in new)).difference(self.words))
        self.words.update(zip(pieces, self.encode_words(pieces)))
        self.words.update((word, b"".join(map(self.words.__getitem__, inner))) for word, inner in new if len(inner) != 1)
        return [b"".join(map(self.words.__getitem__, words)) for words in parts]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each normalised text, from one table of last tokens for all."""
        if self.pairs >= _PAIRS:
            self.fits, self.pairs = [{} for _ in range(len(self.tokens) + 1)], 0
        text = _STOP + _STOP.join(words)
        last: list[int | None] = [None] * len(text)
        # After a character that is in no token, everything begins anew.
        for other in self.other.finditer(text):
            last[other.start()] = _START
        fits = self.fits
        for end, (token, length) in self.automaton.iter(text):
            if last[end] is None:
                before = last[end - length]
                stays = fits[before].get(token)
                if stays is None:
                    stays = fits[before][token] = before == _START or self._fits(before, token)
                    self.pairs += 1
                if stays:
                    last[end] = token
        out, start = [], 0
        for word in words:
            # The word stands right after the stop at ``start``.
            at, ids = start + len(word), []
            while at > start:
                token = last[at]
                if token == _START:
                    ids.append(np.array(self._bytes(text[at]), np.int32).tobytes())
                    at -= 1
                else:
                    ids.append(self.ids[token])
                    at -= len(self.tokens[token])
            out.append(b"".join(reversed(ids)))
            start += len(word) + 1
        return out

    def _bytes(self, character: str) -> list[int]:
        """The ids of a character that is no piece."""
        return self.processor.encode(character)[-len(character.encode()):]

    def _fits(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart when they are joined on their own.

        They don't if some end of the first and some beginning of the second make
        a piece before either is joined to its own token. Of equal scores, the
        pair further left is joined first.
        """
        for end, own in self.ends[before]:
            for begin, other in self.begins[token]:
                score = self.score.get(end + begin)
                if score is not None and score > own and score >= other:
                    return False
        return True

    def _edge(self, token: str, last_join: dict, side: int) -> list[tuple[str, float]]:
        """What stands at one edge of a token while it is made, each with the score of the join that ends it."""
        found, until = [], -np.inf
        while True:
            found.append((token, until))
            if len(token) == 1:
                return found
            until, token = self.score[token], last_join[token][side]

    def _last_join(self, piece: str) -> tuple[str, str] | None:
        """The two parts that are joined at last when a piece is made from its characters."""
        parts, score = list(piece), self.score
        while len(parts) > 1:
            best, at = max((score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                return None
            if len(parts) == 2:
                return parts[0], parts[1]
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return None
