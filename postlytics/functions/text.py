"""Text cleaning and token rules.

Cleaning deletes every character above U+007F before anything else, so
``#café`` becomes ``#caf``. Pieces are what lies between single spaces
(U+0020); tabs, newlines and no-break spaces do not split. A hashtag is a
piece longer than one character starting with ``#``, a mention the same
with ``@``. Tokens are compared exactly: case and punctuation count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHTAG = "hashtag"
MENTION = "mention"
KIND_PREFIX = {HASHTAG: "#", MENTION: "@"}


def clean_text(text: Column) -> Column:
    """Delete every character above U+007F."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def pieces(clean: Column) -> Column:
    """Pieces of clean text between single spaces; empty pieces are kept."""
    return F.split(clean, " ", -1)


def token_kind(piece: Column) -> Column:
    """'hashtag', 'mention' or null for a piece."""
    long_enough = F.length(piece) > 1
    return (F.when(long_enough & piece.startswith("#"), F.lit(HASHTAG))
            .when(long_enough & piece.startswith("@"), F.lit(MENTION)))


def words(clean: Column) -> Column:
    """Maximal runs of a-z and apostrophe in the lower-cased text."""
    return F.regexp_extract_all(F.lower(clean), F.lit("[a-z']+"), 0)


def mention_target(token: Column) -> Column:
    """Account named by a mention: the run of ASCII letters, digits and '_'
    right after the '@', lower-cased; null when that run is empty."""
    name = F.regexp_extract(token, r"^@([A-Za-z0-9_]*)", 1)
    return F.when(F.length(name) > 0, F.lower(name))
