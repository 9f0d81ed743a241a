"""DuckDB statements of the shared decode and keep rules.

They state, in plain SQL over the landed tables, what the Spark plans
compute, and the tests compare both. Each report's own statement sits
beside its Spark plan and starts from these fragments.
"""

# Decoded posts: one row per landed record whose payload is a JSON object
# with an integer id, a string text and a string user.screen_name.
DECODED_POSTS_CTE = r"""
records AS (SELECT DISTINCT record_id, topic, ts, value FROM post_log),
parsed AS (
  SELECT record_id, topic, ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM records),
fields AS (
  SELECT record_id, topic, ts, value, j,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS post_id,
    CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
    CASE WHEN json_type(j, '$.user.screen_name') = 'VARCHAR'
         THEN json_extract_string(j, '$.user.screen_name') END AS screen_name,
    json_extract_string(j, '$.lang') AS lang,
    json_extract_string(j, '$.timestamp_ms') AS ts_ms,
    CASE WHEN json_type(j, '$.coordinates.coordinates') = 'ARRAY'
          AND json_array_length(j, '$.coordinates.coordinates') = 2
          AND json_type(j, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND json_type(j, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN [CAST(json_extract_string(j, '$.coordinates.coordinates[0]') AS DOUBLE),
               CAST(json_extract_string(j, '$.coordinates.coordinates[1]') AS DOUBLE)] END AS point,
    CASE WHEN json_array_length(j, '$.place.bounding_box.coordinates[0]') > 0
         THEN CAST(json_extract(j, '$.place.bounding_box.coordinates[0]') AS DOUBLE[][]) END AS ring,
    json_extract_string(j, '$.place.id') AS place_id
  FROM parsed),
posts AS (
  SELECT record_id, topic, ts, post_id,
         CASE WHEN regexp_full_match(ts_ms, '[0-9]+')
              THEN timezone('UTC', epoch_ms(TRY_CAST(ts_ms AS BIGINT))) END AS created_at,
         lang, screen_name, text, point, ring, place_id
  FROM fields
  WHERE post_id IS NOT NULL AND text IS NOT NULL AND screen_name IS NOT NULL)
"""

# Region rule with the default box: the exact point decides when present,
# otherwise the extent of the place ring must overlap; edges included.
IN_REGION_SQL = r"""
CASE WHEN point IS NOT NULL
     THEN point[1] BETWEEN -0.2287 AND -0.0294 AND point[2] BETWEEN 51.4110 AND 51.5755
     WHEN ring IS NOT NULL
     THEN list_min(list_transform(ring, lambda v: v[1])) <= -0.0294
      AND list_max(list_transform(ring, lambda v: v[1])) >= -0.2287
      AND list_min(list_transform(ring, lambda v: v[2])) <= 51.5755
      AND list_max(list_transform(ring, lambda v: v[2])) >= 51.4110
     ELSE false END
"""

# Kept posts of the all-posts topic with their clean text (needs posts).
KEPT_CTE = r"""
kept AS (
  SELECT *, regexp_replace(text, '[^\x00-\x7F]', '', 'g') AS clean
  FROM posts
  WHERE topic = 'posts_all' AND lang IN ('en') AND (""" + IN_REGION_SQL + r"""))
"""

# Hashtag and mention pieces of kept posts, with their 0-based position
# (needs kept).
TOKENS_CTE = r"""
pieces AS (
  SELECT record_id, ts, screen_name, place_id,
         unnest(string_split(clean, ' ')) AS token,
         generate_subscripts(string_split(clean, ' '), 1) - 1 AS pos
  FROM kept),
tokens AS (
  SELECT * FROM (
    SELECT *, CASE WHEN length(token) > 1 AND starts_with(token, '#') THEN 'hashtag'
                   WHEN length(token) > 1 AND starts_with(token, '@') THEN 'mention' END AS kind
    FROM pieces) WHERE kind IS NOT NULL)
"""

# Lexicon polarity of decoded posts, in whole hundredths (h) and as a label
# (needs posts).
POLARITY_CTE = r"""
wordlists AS (
  SELECT record_id, regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), '[a-z'']+') AS ws
  FROM posts),
word_rows AS (
  SELECT record_id, unnest(ws) AS word, generate_subscripts(ws, 1) AS i, ws FROM wordlists),
hits AS (
  SELECT w.record_id,
         greatest(-10000, least(10000, CAST(l.score AS BIGINT) * coalesce(m.factor, 100))) AS hit
  FROM word_rows w JOIN sentiment_lexicon l ON l.word = w.word
  LEFT JOIN sentiment_modifiers m ON w.i > 1 AND m.word = w.ws[w.i - 1]),
sums AS (SELECT record_id, sum(hit) AS s, count(*) AS n FROM hits GROUP BY record_id),
scored AS (
  SELECT p.record_id, p.post_id,
         CASE WHEN coalesce(s.n, 0) = 0 THEN 0
              ELSE sign(s.s) * ((2 * abs(s.s) + 100 * s.n) // (200 * s.n)) END AS h
  FROM posts p LEFT JOIN sums s USING (record_id)),
polarity AS (
  SELECT record_id, post_id, h / 100.0 AS polarity,
         CASE WHEN h > 60 THEN 'very positive' WHEN h > 10 THEN 'positive'
              WHEN h < -60 THEN 'very negative' WHEN h < -10 THEN 'negative'
              ELSE 'neutral' END AS label
  FROM scored)
"""


KEPT_POSTS_CTE = DECODED_POSTS_CTE + "," + KEPT_CTE
KEPT_TOKENS_CTE = KEPT_POSTS_CTE + "," + TOKENS_CTE
SCORED_POSTS_CTE = DECODED_POSTS_CTE + "," + POLARITY_CTE
SCORED_KEPT_CTE = DECODED_POSTS_CTE + "," + POLARITY_CTE + "," + KEPT_CTE
SCORED_TOKENS_CTE = SCORED_KEPT_CTE + "," + TOKENS_CTE
