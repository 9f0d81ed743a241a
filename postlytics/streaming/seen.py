"""First deliveries of numbered records, told apart by ranges of seen numbers.

A broker numbers the records of each partition one after another. Remembering
every number would let a stream's state grow with the log. Here the state
holds ranges of numbers instead, so it grows only with the gaps between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A record_id holds a partition's number above this many bits, and the place in the partition below.
OFFSET_BITS = 40
# Stretches of this many records go to the lanes of a partition in turn, so that a busy partition is no single task.
# There are many more lanes than tasks, so that the tasks of a large micro-batch get about equal shares.
_STRETCH = 1024
LANES = 256


def first_deliveries(records: DataFrame, lanes: int = LANES) -> DataFrame:
    """The records of a stream whose record_id was not seen before, however late they come.

    Columns and values stay as they are, invalid text included. ``record_id``
    must not be null. ``lanes`` can't change once a stream has run; the state
    keeps their number, and a stream that goes on with another one fails.
    """
    types = dict(records.dtypes)
    # Times and texts pass through Python as numbers and bytes, which keeps them exact.
    pack = {"timestamp": lambda c: F.unix_micros(c), "string": lambda c: F.col(c).cast("binary")}
    unpack = {"timestamp": lambda c: F.timestamp_micros(c), "string": lambda c: F.col(c).cast("string")}
    packed = {"timestamp": "long", "string": "binary"}
    plain = records.select(*(pack.get(kind, F.col)(c).alias(c) for c, kind in types.items()))
    place = F.col("record_id").bitwiseAND((1 << OFFSET_BITS) - 1)
    lane = F.floor(place / _STRETCH) % lanes
    grouped = plain.withColumns({"_partition": F.shiftright("record_id", OFFSET_BITS), "_lane": lane}).groupBy("_partition", "_lane")
    schema = ", ".join(f"`{c}` {packed.get(kind, kind)}" for c, kind in types.items())

    def keep_new(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen, before = state.get if state.exists else (b"", lanes)
        if before != lanes:
            raise ValueError(f"the stream began with {before} lanes, not {lanes}")
        ranges = np.frombuffer(seen, np.int64).reshape(-1, 2)
        for frame in frames:
            at = frame["record_id"].to_numpy() & ((1 << OFFSET_BITS) - 1)
            # Counted within the lane, the lane's stretches follow each other without gaps.
            new, ranges = add_to_ranges(ranges, at // (_STRETCH * lanes) * _STRETCH + at % _STRETCH)
            yield frame.loc[new, list(types)]
        state.update((ranges.tobytes(), lanes))

    kept = grouped.applyInPandasWithState(keep_new, schema, "seen binary, lanes int", "append", GroupStateTimeout.NoTimeout)
    return kept.select(*(unpack.get(kind, F.col)(c).alias(c) for c, kind in types.items()))


def add_to_ranges(ranges: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which numbers are new (of equal ones, the first), and the ranges with them; a range ends before its second number."""
    found, first = np.unique(numbers, return_index=True)
    before = np.searchsorted(ranges[:, 0], found, "right") - 1
    new = (before < 0) | (found >= np.append(ranges[:, 1], 0)[before])
    mask = np.zeros(len(numbers), bool)
    mask[first[new]] = True
    both = np.concatenate([ranges, np.stack([found[new], found[new] + 1], axis=1)])
    both = both[np.argsort(both[:, 0], kind="stable")]
    apart = both[1:, 0] != both[:-1, 1]
    return mask, np.stack([both[np.append(True, apart)[:len(both)], 0], both[np.append(apart, True)[:len(both)], 1]], axis=1)
