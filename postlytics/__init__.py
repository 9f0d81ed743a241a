"""postlytics: stream analytics for short public posts, built on Spark.

The library decodes raw post payloads landed from a message log, keeps the
posts of one area and language, ranks hashtags and mentioned accounts over
sliding windows, scores the sentiment of each post with a word lexicon or a
trained model, and produces a located sentiment feed for a live map.

Layout:

* ``sources``   -- reading landed tables and decoding payloads.
* ``functions`` -- Column -> Column helpers (text, geometry, sentiment).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- one function per report or job, ``(spark, base, ...)``.
* ``streaming`` -- Structured Streaming jobs and their sinks.
"""

from postlytics.config import Region, DEFAULT_REGION, DEFAULT_LANGUAGES

__all__ = ["Region", "DEFAULT_REGION", "DEFAULT_LANGUAGES"]
