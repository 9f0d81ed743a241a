"""Building small landed tables for tests.

Every payload built here is made up for the tests; none is real data.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

# Word scores in hundredths and modifier factors in percent, small made-up
# tables for exact expectations.
TEST_LEXICON = [("excellent", 100), ("good", 50), ("nice", 40), ("dull", -20), ("slow", -30), ("awful", -100)]
TEST_MODIFIERS = [("very", 130), ("not", -50)]

IN_BOX = [-0.1276, 51.5072]
RING_IN = [[-0.25, 51.25], [-0.25, 51.75], [0.0, 51.75], [0.0, 51.25]]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def payload(post_id: int, text, screen_name="ann", lang="en", point=None, ring=None, place_id="p1",
            created_ms: int | None = None) -> str:
    """A made-up post payload in the landed JSON layout."""
    body = {"id": post_id, "text": text, "user": {"screen_name": screen_name}, "lang": lang}
    if created_ms is not None:
        body["timestamp_ms"] = str(created_ms)
    body["coordinates"] = None if point is None else {"type": "Point", "coordinates": point}
    if ring is not None:
        body["place"] = {"id": place_id, "bounding_box": {"type": "Polygon", "coordinates": [ring]}}
    return json.dumps(body)


def write_post_log(folder: str, rows: list[tuple[int, str, datetime, str | None]], name: str = "post_log") -> str:
    """rows: (record_id, topic, ts, value)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "record_id": pa.array([r[0] for r in rows], pa.int64()),
        "topic": pa.array([r[1] for r in rows], pa.string()),
        "ts": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
        "value": pa.array([r[3] for r in rows], pa.string()),
    })
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    return path


def write_lexicon(folder: str, lexicon=TEST_LEXICON, modifiers=TEST_MODIFIERS) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pandas(pd.DataFrame(lexicon, columns=["word", "score"]).astype({"score": "int32"}),
                                        preserve_index=False), os.path.join(folder, "sentiment_lexicon.parquet"))
    pq.write_table(pa.Table.from_pandas(pd.DataFrame(modifiers, columns=["word", "factor"]).astype({"factor": "int32"}),
                                        preserve_index=False), os.path.join(folder, "sentiment_modifiers.parquet"))
