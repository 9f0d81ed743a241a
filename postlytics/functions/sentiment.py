"""Lexicon sentiment scoring as JVM-side column expressions.

A post's words are the maximal runs of a-z and apostrophe in its lower-cased
clean text. Each word found in the lexicon is a hit worth
``score * factor(previous word)``, where scores are in hundredths and
factors in percent (100 when the previous word is no modifier), clamped to
[-10000, 10000]. With hits summing to ``s`` over ``h`` hits the polarity is
``s / (100 h)`` hundredths, rounded half away from zero with integer
arithmetic, so no binary rounding error can move a post across a cut-off.
Words outside the lexicon do not dilute the mean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.functions.text import words

VERY_POSITIVE = "very positive"
POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
VERY_NEGATIVE = "very negative"
LABELS = (VERY_POSITIVE, POSITIVE, NEUTRAL, NEGATIVE, VERY_NEGATIVE)

HIT_LIMIT = 10000
NO_MODIFIER = 100


def rounded_mean_hundredths(total: Column, count: Column, scale: int) -> Column:
    """``total / (scale * count)`` rounded half away from zero, exactly.

    ``total`` and ``count`` are integers; the result is a long, or 0 when
    ``count`` is 0.
    """
    t = total.cast("long")
    c = count.cast("long")
    magnitude = F.floor((F.abs(t) * 2 + c * scale) / (c * (2 * scale)))
    return F.when(c > 0, F.signum(t).cast("long") * magnitude.cast("long")).otherwise(F.lit(0).cast("long"))


def label_from_hundredths(h: Column) -> Column:
    """Five-level label from a polarity in whole hundredths."""
    return (F.when(h > 60, VERY_POSITIVE).when(h > 10, POSITIVE)
            .when(h < -60, VERY_NEGATIVE).when(h < -10, NEGATIVE)
            .otherwise(NEUTRAL))


def label_from_polarity(p: Column) -> Column:
    """Five-level label from a polarity in [-1, 1] with strict cut-offs."""
    return (F.when(p > 0.60, VERY_POSITIVE).when(p > 0.10, POSITIVE)
            .when(p < -0.60, VERY_NEGATIVE).when(p < -0.10, NEGATIVE)
            .otherwise(NEUTRAL))


def lookup(table: Column, word: Column) -> Column:
    """Value of ``word`` in a hashed lookup table (an array of maps indexed
    by ``pmod(hash(word), size)``), or null when absent."""
    bucket = F.pmod(F.hash(word), F.size(table))
    return F.try_element_at(F.get(table, bucket), word)


def hit_values(word_list: Column, lexicon: Column, modifiers: Column) -> Column:
    """One clamped hit value per word (null for words outside the lexicon).

    ``lexicon`` and ``modifiers`` are hashed lookup tables word -> int.
    """
    previous = F.concat(F.array(F.lit(None).cast("string")), word_list)

    def hit(word: Column, prev: Column) -> Column:
        score = lookup(lexicon, word)
        factor = F.coalesce(lookup(modifiers, prev), F.lit(NO_MODIFIER))
        raw = score.cast("long") * factor.cast("long")
        return F.when(score.isNotNull(), F.least(F.greatest(raw, F.lit(-HIT_LIMIT)), F.lit(HIT_LIMIT)))

    return F.zip_with(word_list, previous, hit)


def sentiment_hits(clean: Column, lexicon: Column, modifiers: Column) -> Column:
    """The clamped hit values of clean text, from hashed lookup tables."""
    return F.array_compact(hit_values(words(clean), lexicon, modifiers))


def hundredths_of_hits(hits: Column) -> Column:
    """Polarity in whole hundredths from an array of hit values."""
    total = F.aggregate(hits, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return rounded_mean_hundredths(total, F.size(hits), 100)


def polarity_hundredths(clean: Column, lexicon: Column, modifiers: Column) -> Column:
    """Polarity in whole hundredths of clean text, from hashed lookup tables."""
    return hundredths_of_hits(sentiment_hits(clean, lexicon, modifiers))


def hundredths_to_polarity(h: Column) -> Column:
    return (h / F.lit(100.0)).cast("double")
