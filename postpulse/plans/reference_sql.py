"""Reference SQL (DuckDB dialect) for the core jobs, used as an independent test.

Each constant computes what the job of the same name returns, over views
named after the stored tables (feed, lexicon, boxes, keywords, follows,
board_updates). It is written the plain relational way, without the
shortcuts of the Spark jobs: words are exploded and joined to the lexicon,
negation is a ``lag``, and every row is copied into each of its 150 windows
directly instead of through panes.
"""

from __future__ import annotations

# Shared steps: records, parsed posts, sentences, scores, analysed posts.
_BASE = r"""
WITH rec AS (
  SELECT topic, record_partition, record_offset, arrival_time, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM feed
),
obj AS (
  SELECT *,
         (json_extract(value, '$.delete') IS NOT NULL OR json_extract(value, '$.limit') IS NOT NULL
          OR json_extract(value, '$.scrub_geo') IS NOT NULL OR json_extract(value, '$.warning') IS NOT NULL)
           AS is_notice
  FROM rec WHERE is_object
),
nonnotice AS (
  SELECT r.topic, r.record_partition, r.record_offset, r.arrival_time, r.value, r.is_object
  FROM rec r LEFT JOIN obj o USING (topic, record_partition, record_offset)
  WHERE o.is_notice IS NULL OR NOT o.is_notice
),
posts AS (
  SELECT topic, record_partition, record_offset, arrival_time, value,
    CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) END AS post_id,
    CASE WHEN json_type(value, '$.user.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(value, '$.user.id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(value, '$.user.screen_name') = 'VARCHAR'
         THEN json_extract_string(value, '$.user.screen_name') END AS screen_name,
    CASE WHEN json_type(value, '$.user.name') = 'VARCHAR' THEN json_extract_string(value, '$.user.name') END
      AS user_name,
    CASE WHEN json_type(value, '$.lang') = 'VARCHAR' THEN json_extract_string(value, '$.lang') END AS lang,
    CASE WHEN json_type(value, '$.created_at') = 'VARCHAR'
         THEN json_extract_string(value, '$.created_at') END AS created_at,
    CASE WHEN json_type(value, '$.text') = 'VARCHAR' THEN json_extract_string(value, '$.text') END AS text,
    CASE WHEN json_type(value, '$.coordinates.coordinates') = 'ARRAY'
          AND json_array_length(value, '$.coordinates.coordinates') = 2
          AND json_type(value, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND json_type(value, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(value, '$.coordinates.coordinates[0]') AS DOUBLE) END AS lon,
    CASE WHEN json_type(value, '$.coordinates.coordinates') = 'ARRAY'
          AND json_array_length(value, '$.coordinates.coordinates') = 2
          AND json_type(value, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND json_type(value, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(value, '$.coordinates.coordinates[1]') AS DOUBLE) END AS lat
  FROM obj WHERE NOT is_notice
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_at,
           '[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
         THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') END AS event_time
  FROM posts
),
lex AS (
  SELECT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS word, max(weight) AS weight
  FROM lexicon
  WHERE weight IS NOT NULL AND lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) <> ''
  GROUP BY 1
),
sent_lists AS (
  SELECT topic, record_partition, record_offset, post_id,
    list_filter(list_transform(
      string_split(regexp_replace(text, '([.!?])[ \t\r]+', '\1' || chr(10), 'g'), chr(10)),
      lambda s: trim(s, ' ' || chr(9) || chr(13))), lambda s: s <> '') AS sl
  FROM timed WHERE text IS NOT NULL
),
sentences AS (
  SELECT topic, record_partition, record_offset, post_id,
         CAST(generate_subscripts(sl, 1) - 1 AS INTEGER) AS pos, unnest(sl) AS sentence
  FROM sent_lists
),
word_lists AS (
  SELECT topic, record_partition, record_offset, pos,
         regexp_extract_all(lower(sentence), '[a-z'']+') AS wl
  FROM sentences
),
word_rows AS (
  SELECT topic, record_partition, record_offset, pos,
         generate_subscripts(wl, 1) AS wpos, unnest(wl) AS word
  FROM word_lists
),
word_signed AS (
  SELECT w.*, lag(word) OVER (PARTITION BY topic, record_partition, record_offset, pos ORDER BY wpos) AS prev
  FROM word_rows w
),
sentence_scores AS (
  SELECT s.topic, s.record_partition, s.record_offset, s.pos, s.sentence,
         CAST(COALESCE(sum(CASE WHEN ws.prev IN ('not', 'no', 'never') THEN -l.weight ELSE l.weight END), 0)
              AS INTEGER) AS score
  FROM sentences s
  LEFT JOIN word_signed ws USING (topic, record_partition, record_offset, pos)
  LEFT JOIN lex l ON l.word = ws.word
  GROUP BY ALL
),
sentence_classes AS (
  SELECT *, CAST(least(greatest(score, -2), 2) + 2 AS INTEGER) AS class,
         CASE WHEN least(greatest(score, -2), 2) + 2 IN (0, 1) THEN 'NEGATIVE'
              WHEN least(greatest(score, -2), 2) + 2 = 2 THEN 'NEUTRAL' ELSE 'POSITIVE' END AS sentiment
  FROM sentence_scores
),
main AS (
  SELECT topic, record_partition, record_offset,
         arg_max(pos, length(sentence) * 100000 - pos) AS main_pos
  FROM sentences GROUP BY ALL
),
main_sentiment AS (
  SELECT m.topic, m.record_partition, m.record_offset, m.main_pos, c.class, c.sentiment
  FROM main m JOIN sentence_classes c
    ON c.topic = m.topic AND c.record_partition = m.record_partition
   AND c.record_offset = m.record_offset AND c.pos = m.main_pos
),
scored AS (
  SELECT t.topic, t.record_partition, t.record_offset, t.arrival_time, t.post_id, t.screen_name, t.text,
         t.event_time, t.lon, t.lat, ms.class, ms.sentiment,
         CASE WHEN ms.sentiment = 'NEGATIVE' THEN 1 ELSE 0 END AS negative,
         CASE WHEN ms.sentiment = 'NEUTRAL' THEN 1 ELSE 0 END AS neutral,
         CASE WHEN ms.sentiment = 'POSITIVE' THEN 1 ELSE 0 END AS positive
  FROM timed t JOIN main_sentiment ms USING (topic, record_partition, record_offset)
  WHERE t.lang IS NULL OR t.lang = 'en'
),
token_lists AS (
  SELECT topic, record_partition, record_offset, screen_name, event_time, sentiment,
         negative, neutral, positive, list_filter(string_split(text, ' '), lambda x: x <> '') AS tl
  FROM scored
),
tokens AS (
  SELECT topic, record_partition, record_offset, screen_name, event_time, sentiment,
         negative, neutral, positive,
         CAST(generate_subscripts(tl, 1) - 1 AS INTEGER) AS pos, unnest(tl) AS token
  FROM token_lists
),
hashtags AS (
  SELECT * , token AS label FROM tokens WHERE starts_with(token, '#') AND length(token) > 1
),
mentions AS (
  SELECT * , token AS label FROM tokens WHERE starts_with(token, '@') AND length(token) > 1
)
"""

_VERDICT = """
  CASE WHEN NOT is_object THEN 'malformed'
       WHEN json_type(value, '$.lang') = 'VARCHAR' AND json_type(value, '$.text') = 'VARCHAR'
       THEN CASE WHEN json_extract_string(value, '$.lang') = 'en' THEN 'accepted' ELSE 'wrong_language' END
       ELSE 'malformed' END
"""

_WINDOWED = """
windowed AS (
  SELECT x.*, ws
  FROM src x,
       LATERAL (SELECT unnest(generate_series(
           CAST(floor(epoch(x.event_time) / 6) * 6 - 894 AS BIGINT),
           CAST(floor(epoch(x.event_time) / 6) * 6 AS BIGINT), 6)) AS ws)
  WHERE x.event_time IS NOT NULL
)
"""


def _window_counts(source: str) -> str:
    return (_BASE + ", src AS (" + source + ")," + _WINDOWED + """
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 900) * 1000000) AS window_end,
       label, CAST(count(*) AS BIGINT) AS total, CAST(sum(negative) AS BIGINT) AS negative,
       CAST(sum(neutral) AS BIGINT) AS neutral, CAST(sum(positive) AS BIGINT) AS positive
FROM windowed GROUP BY ALL
""")


def _top(source: str) -> str:
    return ("SELECT window_start, window_end, CAST(rank AS BIGINT) AS rank, label, total, negative, neutral, "
            "positive FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY total DESC, label) "
            "AS rank FROM (" + _window_counts(source) + ")) WHERE rank <= 10")


RECORD_VERDICTS = _BASE + f"""
SELECT topic, record_partition, record_offset, {_VERDICT} AS verdict FROM nonnotice
"""

ENGLISH_GATE = _BASE + f"""
SELECT topic, record_partition, record_offset, arrival_time, value FROM nonnotice
WHERE {_VERDICT} <> 'wrong_language'
"""

PARSE_POSTS = _BASE + """
SELECT topic, record_partition, record_offset, post_id, user_id, screen_name, user_name, lang, created_at,
       text, lon, lat FROM posts
"""

POST_EVENT_TIME = _BASE + """
SELECT topic, record_partition, record_offset, post_id, event_time,
       CAST(epoch_ms(event_time) AS BIGINT) AS event_ms FROM timed
"""

TEXT_QUARANTINE = _BASE + f""",
gated AS (SELECT *, {_VERDICT} AS verdict FROM nonnotice),
judged AS (
  SELECT topic, record_partition, record_offset, verdict,
    CASE WHEN NOT is_object THEN 'unparsed'
         WHEN json_type(value, '$.text') IS DISTINCT FROM 'VARCHAR' THEN 'no_text'
         WHEN regexp_full_match(json_extract_string(value, '$.text'), '[ \t\n\r]*') THEN 'blank_text'
         WHEN json_type(value, '$.created_at') IS DISTINCT FROM 'VARCHAR' THEN 'no_event_time'
         WHEN NOT regexp_full_match(json_extract_string(value, '$.created_at'),
           '[A-Za-z]{{3}} [A-Za-z]{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} \\+0000 [0-9]{{4}}')
           THEN 'no_event_time'
         WHEN try_strptime(substr(json_extract_string(value, '$.created_at'), 5), '%b %d %H:%M:%S +0000 %Y')
           IS NULL THEN 'no_event_time' END AS reason
  FROM gated
)
SELECT topic, record_partition, record_offset, reason FROM judged
WHERE verdict <> 'wrong_language' AND reason IS NOT NULL
"""

LEXICON_ENTRIES = _BASE + "SELECT word, CAST(weight AS INTEGER) AS weight FROM lex"

POST_SENTENCES = _BASE + """
SELECT topic, record_partition, record_offset, post_id, pos, sentence,
       CAST(length(sentence) AS INTEGER) AS n_chars FROM sentences
"""

SENTENCE_SENTIMENTS = _BASE + """
SELECT topic, record_partition, record_offset, pos, sentence, score, class, sentiment FROM sentence_classes
"""

POST_MAIN_SENTIMENT = _BASE + """
SELECT ms.topic, ms.record_partition, ms.record_offset, t.post_id, ms.main_pos, ms.class, ms.sentiment
FROM main_sentiment ms JOIN timed t USING (topic, record_partition, record_offset)
"""

SCORED_POSTS = _BASE + """
SELECT topic, record_partition, record_offset, post_id, screen_name, text, event_time, class, sentiment,
       negative, neutral, positive FROM scored
"""

POST_TOKENS = _BASE + """
SELECT topic, record_partition, record_offset, pos, token, screen_name, event_time, sentiment FROM tokens
"""

HASHTAG_OCCURRENCES = _BASE + """
SELECT topic, record_partition, record_offset, pos, label, event_time, sentiment FROM hashtags
"""

MENTION_OCCURRENCES = _BASE + """
SELECT topic, record_partition, record_offset, pos, label, event_time, sentiment FROM mentions
"""

_MOOD = """CAST(count(*) AS BIGINT) AS total, CAST(sum(negative) AS BIGINT) AS negative,
       CAST(sum(neutral) AS BIGINT) AS neutral, CAST(sum(positive) AS BIGINT) AS positive"""

HASHTAG_MOOD_TOTALS = _BASE + f"SELECT label, {_MOOD} FROM hashtags GROUP BY label"
MENTION_MOOD_TOTALS = _BASE + f"SELECT label, {_MOOD} FROM mentions GROUP BY label"
AUTHOR_MOOD_TOTALS = _BASE + f"""
SELECT screen_name AS label, {_MOOD} FROM scored WHERE screen_name IS NOT NULL GROUP BY screen_name
"""
OVERALL_SENTIMENT_TOTALS = _BASE + """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(coalesce(sum(negative), 0) AS BIGINT) AS negative,
       CAST(coalesce(sum(neutral), 0) AS BIGINT) AS neutral, CAST(coalesce(sum(positive), 0) AS BIGINT) AS positive
FROM scored
"""

HASHTAG_WINDOW_COUNTS = _window_counts("SELECT label, event_time, negative, neutral, positive FROM hashtags")
MENTION_WINDOW_COUNTS = _window_counts("SELECT label, event_time, negative, neutral, positive FROM mentions")
AUTHOR_WINDOW_COUNTS = _window_counts(
    "SELECT screen_name AS label, event_time, negative, neutral, positive FROM scored "
    "WHERE screen_name IS NOT NULL")
SENTIMENT_WINDOW_TOTALS = ("SELECT window_start, window_end, total, negative, neutral, positive FROM ("
                           + _window_counts("SELECT NULL AS label, event_time, negative, neutral, positive "
                                            "FROM scored") + ")")
TOP_HASHTAGS = _top("SELECT label, event_time, negative, neutral, positive FROM hashtags")
TOP_MENTIONS = _top("SELECT label, event_time, negative, neutral, positive FROM mentions")
TOP_AUTHORS = _top("SELECT screen_name AS label, event_time, negative, neutral, positive FROM scored "
                   "WHERE screen_name IS NOT NULL")

FLAGSHIP_CALIFORNIA_HASHTAGS = _BASE + f""",
box AS (SELECT * FROM boxes WHERE box_id = 1),
inside AS (
  SELECT h.* FROM hashtags h JOIN scored s USING (topic, record_partition, record_offset), box b
  WHERE s.lon BETWEEN b.west AND b.east AND s.lat BETWEEN b.south AND b.north
    AND h.event_time >= TIMESTAMP '2026-03-14 12:30:00' AND h.event_time < TIMESTAMP '2026-03-14 12:45:00'
),
tallied AS (SELECT label, {_MOOD} FROM inside GROUP BY label)
SELECT CAST(rank AS BIGINT) AS rank, label, total, negative, neutral, positive FROM (
  SELECT *, row_number() OVER (ORDER BY total DESC, label) AS rank FROM tallied) WHERE rank <= 10
"""

LANGUAGE_COUNTS = _BASE + """
SELECT CASE WHEN json_type(value, '$.lang') IS NULL THEN '<missing>'
            WHEN json_type(value, '$.lang') = 'NULL' THEN '<null>'
            WHEN json_type(value, '$.lang') = 'VARCHAR' THEN json_extract_string(value, '$.lang')
            ELSE '<other>' END AS lang,
       CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT post_id) AS BIGINT) AS posts
FROM posts GROUP BY 1
"""

VALID_BOXES = """
SELECT box_id, box_name, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN west IS NULL OR south IS NULL OR east IS NULL OR north IS NULL THEN 'null_corner'
                 WHEN west < -180 OR west > 180 OR east < -180 OR east > 180 THEN 'longitude_range'
                 WHEN south < -90 OR south > 90 OR north < -90 OR north > 90 THEN 'latitude_range'
                 WHEN west >= east THEN 'west_not_below_east'
                 WHEN south >= north THEN 'south_not_below_north' END AS reason
  FROM boxes)
"""

FOLLOWED_AUTHOR_POSTS = _BASE + """
SELECT topic, record_partition, record_offset, post_id, user_id FROM posts
WHERE user_id IN (SELECT user_id FROM follows)
"""

LATE_ARRIVAL_REPORT = _BASE + """,
lagged AS (SELECT topic, (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS lag
           FROM scored WHERE event_time IS NOT NULL)
SELECT topic, CAST(count(*) AS BIGINT) AS posts, CAST(sum(CASE WHEN lag > 6 THEN 1 ELSE 0 END) AS BIGINT) AS late_6s,
       CAST(sum(CASE WHEN lag > 900 THEN 1 ELSE 0 END) AS BIGINT) AS late_900s,
       CAST(sum(CASE WHEN lag < 0 THEN 1 ELSE 0 END) AS BIGINT) AS early, CAST(max(lag) AS DOUBLE) AS max_lag_s
FROM lagged GROUP BY topic
"""



def _window_rows(source: str, time_expr: str = "event_time") -> str:
    """``source`` rows (board, label, t, moods) copied into each of their 150 windows."""
    return f"""
src AS ({source}),
windowed AS (
  SELECT x.*, ws FROM src x,
       LATERAL (SELECT unnest(generate_series(
           CAST(floor(epoch_us(x.t) / 6000000) * 6 - 894 AS BIGINT),
           CAST(floor(epoch_us(x.t) / 6000000) * 6 AS BIGINT), 6)) AS ws)
  WHERE x.t IS NOT NULL
),
tallies AS (
  SELECT board, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 900) * 1000000) AS window_end,
         label, {_MOOD_T}
  FROM windowed GROUP BY ALL
)"""


_MOOD_T = """CAST(count(*) AS BIGINT) AS total, CAST(sum(negative) AS BIGINT) AS negative,
         CAST(sum(neutral) AS BIGINT) AS neutral, CAST(sum(positive) AS BIGINT) AS positive"""

_BOARD_SOURCE = """
  SELECT 'hashtags' AS board, label, {t} AS t, negative, neutral, positive FROM hashtags h
    JOIN (SELECT topic, record_partition, record_offset, arrival_time FROM scored) USING (topic, record_partition, record_offset)
  UNION ALL
  SELECT 'mentions', label, {t}, negative, neutral, positive FROM mentions
    JOIN (SELECT topic, record_partition, record_offset, arrival_time FROM scored) USING (topic, record_partition, record_offset)
  UNION ALL
  SELECT 'authors', screen_name, {t}, negative, neutral, positive FROM scored WHERE screen_name IS NOT NULL
"""

_RANKED = """
ranked AS (
  SELECT board, window_start, window_end,
         CAST(row_number() OVER (PARTITION BY board, window_start ORDER BY total DESC, label) AS BIGINT) AS rank,
         label, total, negative, neutral, positive
  FROM tallies WHERE board <> 'totals'
)"""

BOARD_RANKS = _BASE + "," + _window_rows(_BOARD_SOURCE.format(t="event_time")) + "," + _RANKED + \
    "\nSELECT * FROM ranked"

ARRIVAL_TIME_BOARDS = _BASE + "," + _window_rows(_BOARD_SOURCE.format(t="arrival_time")) + "," + _RANKED + \
    "\nSELECT * FROM ranked WHERE rank <= 10"

TREND_TALLY_BACKFILL = _BASE + "," + _window_rows(
    _BOARD_SOURCE.format(t="event_time")
    + " UNION ALL SELECT 'totals', NULL, event_time, negative, neutral, positive FROM scored") + """
SELECT board, window_start, window_end, label, total, negative, neutral, positive FROM tallies
"""

SIX_SECOND_PANES = _BASE + """,
src AS (""" + _BOARD_SOURCE.format(t="event_time") + """
  UNION ALL SELECT 'totals', NULL, event_time, negative, neutral, positive FROM scored)
SELECT board, make_timestamp(CAST(floor(epoch(t) / 6) * 6 AS BIGINT) * 1000000) AS pane_start,
       make_timestamp((CAST(floor(epoch(t) / 6) * 6 AS BIGINT) + 6) * 1000000) AS pane_end, label,
       """ + _MOOD_T + """
FROM src WHERE t IS NOT NULL GROUP BY ALL
"""

# Hashtag window counts against the same hashtag's count in the window 900 s earlier.
RISING_HASHTAGS = """
WITH counts AS (""" + HASHTAG_WINDOW_COUNTS + """),
grown AS (
  SELECT c.window_start, c.window_end, c.label, c.total, coalesce(p.total, 0) AS previous_total,
         c.total - coalesce(p.total, 0) AS growth
  FROM counts c LEFT JOIN counts p
    ON p.label = c.label AND p.window_start = c.window_start - INTERVAL 900 SECOND)
SELECT window_start, window_end, rank, label, total, previous_total, growth FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY growth DESC, total DESC, label) AS BIGINT)
         AS rank FROM grown WHERE growth > 0) WHERE rank <= 10
"""
# Top ten (author, mention) pairs per window; the pair label is author, a space, the mention.
AUTHOR_MENTION_PAIRS = (
    "SELECT window_start, window_end, rank, regexp_extract(label, '^(.*) ', 1) AS author, "
    "regexp_extract(label, ' ([^ ]*)$', 1) AS mention, total, negative, neutral, positive FROM ("
    + _top("SELECT screen_name || ' ' || label AS label, event_time, negative, neutral, positive "
           "FROM mentions WHERE screen_name IS NOT NULL") + ")")
# Window total over the window's 15 minutes, truncated.
POSTS_PER_MINUTE = ("SELECT window_start, window_end, total, CAST(floor(total * 60.0 / 900.0) AS BIGINT) "
                    "AS posts_per_minute FROM (" + SENTIMENT_WINDOW_TOTALS + ")")
SENTIMENT_WINDOW_SHARES = """
SELECT window_start, window_end, total,
  CASE WHEN total > 0 THEN CAST(trunc(CAST(negative AS DOUBLE) / total * 100) AS INTEGER) ELSE 0 END AS negative_pct,
  CASE WHEN total > 0 THEN CAST(trunc(CAST(neutral AS DOUBLE) / total * 100) AS INTEGER) ELSE 0 END AS neutral_pct,
  CASE WHEN total > 0 THEN CAST(trunc(CAST(positive AS DOUBLE) / total * 100) AS INTEGER) ELSE 0 END AS positive_pct
FROM (""" + SENTIMENT_WINDOW_TOTALS + ")"

POST_MAIN_SENTIMENT_UTF16 = _BASE + r""",
main16 AS (
  SELECT topic, record_partition, record_offset,
         arg_max(pos, (length(sentence) + length(regexp_replace(sentence, '[^\x{10000}-\x{10FFFF}]', '', 'g')))
                      * 100000 - pos) AS main_pos
  FROM sentences GROUP BY ALL
)
SELECT m.topic, m.record_partition, m.record_offset, t.post_id, m.main_pos, c.class, c.sentiment
FROM main16 m
JOIN sentence_classes c ON c.topic = m.topic AND c.record_partition = m.record_partition
 AND c.record_offset = m.record_offset AND c.pos = m.main_pos
JOIN timed t ON t.topic = m.topic AND t.record_partition = m.record_partition AND t.record_offset = m.record_offset
"""

REDELIVERY_DEDUP = _BASE + """,
firsts AS (
  SELECT post_id, CAST(count(*) AS BIGINT) AS deliveries,
         min({'a': arrival_time, 't': topic, 'p': record_partition, 'o': record_offset}) AS f,
         CAST(count(DISTINCT value) AS BIGINT) AS value_variants
  FROM posts WHERE post_id IS NOT NULL GROUP BY post_id
)
SELECT post_id, deliveries, f.t AS topic, f.p AS record_partition, f.o AS record_offset, f.a AS first_arrival,
       value_variants FROM firsts
"""

DEDUPLICATED_SENTIMENT_TOTALS = _BASE + """,
ranked_deliveries AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY arrival_time, topic, record_partition, record_offset) AS n
  FROM scored
),
once AS (SELECT * FROM ranked_deliveries WHERE post_id IS NULL OR n = 1),""" + _window_rows(
    "SELECT 'totals' AS board, NULL AS label, event_time AS t, negative, neutral, positive FROM once") + """
SELECT window_start, window_end, total, negative, neutral, positive FROM tallies
"""

VERDICT_MINUTE_COUNTS = _BASE + f"""
SELECT date_trunc('minute', arrival_time) AS minute_start, {_VERDICT} AS verdict, CAST(count(*) AS BIGINT) AS records
FROM nonnotice GROUP BY ALL
"""

_VALID_BOXES_CTE = """
valid AS (
  SELECT * FROM boxes WHERE west IS NOT NULL AND south IS NOT NULL AND east IS NOT NULL AND north IS NOT NULL
    AND west BETWEEN -180 AND 180 AND east BETWEEN -180 AND 180 AND south BETWEEN -90 AND 90
    AND north BETWEEN -90 AND 90 AND west < east AND south < north
)"""

POSTS_IN_BOXES = _BASE + "," + _VALID_BOXES_CTE + """
SELECT p.topic, p.record_partition, p.record_offset, p.post_id, b.box_id
FROM posts p JOIN valid b ON p.lon BETWEEN b.west AND b.east AND p.lat BETWEEN b.south AND b.north
WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL
"""

BOX_SENTIMENT_TOTALS = _BASE + "," + _VALID_BOXES_CTE + f""",
inside AS (
  SELECT b.box_id, {_MOOD_T}
  FROM scored s JOIN valid b ON s.lon BETWEEN b.west AND b.east AND s.lat BETWEEN b.south AND b.north
  GROUP BY b.box_id
)
SELECT v.box_id, v.box_name, CAST(coalesce(i.total, 0) AS BIGINT) AS total,
       CAST(coalesce(i.negative, 0) AS BIGINT) AS negative, CAST(coalesce(i.neutral, 0) AS BIGINT) AS neutral,
       CAST(coalesce(i.positive, 0) AS BIGINT) AS positive
FROM valid v LEFT JOIN inside i USING (box_id)
"""

_PHRASES = r"""
phrases AS (
  SELECT DISTINCT lower(regexp_replace(regexp_replace(keyword, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS phrase
  FROM keywords
),
clean_phrases AS (
  SELECT phrase, string_split(phrase, ' ') AS words FROM phrases WHERE phrase IS NOT NULL AND phrase <> ''
)"""

_MATCHES = r""",
post_word_lists AS (
  SELECT topic, record_partition, record_offset,
         list_filter(regexp_split_to_array(lower(text), '[^\p{{L}}\p{{Nd}}_#@]+'), lambda w: w <> '') AS pw
  FROM {source} WHERE text IS NOT NULL
),
pairs AS (
  SELECT w.topic, w.record_partition, w.record_offset, c.phrase
  FROM post_word_lists w, clean_phrases c WHERE list_has_all(w.pw, c.words)
)"""

NORMALIZED_KEYWORDS = "WITH " + _PHRASES.strip() + "\nSELECT phrase, words FROM clean_phrases"

KEYWORD_MATCH_POSTS = _BASE + "," + _PHRASES + _MATCHES.format(source="posts") + """
SELECT p.topic, p.record_partition, p.record_offset, p.post_id, list_sort(list(x.phrase)) AS matched
FROM pairs x JOIN posts p USING (topic, record_partition, record_offset)
GROUP BY p.topic, p.record_partition, p.record_offset, p.post_id
"""

KEYWORD_SENTIMENT_TOTALS = _BASE + "," + _PHRASES + _MATCHES.format(source="scored") + f""",
tallied AS (
  SELECT x.phrase, {_MOOD_T}
  FROM pairs x JOIN scored s USING (topic, record_partition, record_offset) GROUP BY x.phrase
)
SELECT c.phrase, CAST(coalesce(t.total, 0) AS BIGINT) AS total, CAST(coalesce(t.negative, 0) AS BIGINT) AS negative,
       CAST(coalesce(t.neutral, 0) AS BIGINT) AS neutral, CAST(coalesce(t.positive, 0) AS BIGINT) AS positive
FROM clean_phrases c LEFT JOIN tallied t USING (phrase)
"""

READ_LANDED_POSTS = _BASE + """
SELECT topic, record_partition, record_offset, value FROM nonnotice WHERE value IS NOT NULL
"""

WINDOW_SNAPSHOT_AS_OF = _BASE + """,
win AS (SELECT * FROM scored WHERE event_time >= TIMESTAMP '2026-03-14 11:45:00'
                               AND event_time < TIMESTAMP '2026-03-14 12:00:00'),
boards AS (
  SELECT 'hashtags' AS board, h.label, h.negative, h.neutral, h.positive FROM hashtags h
    JOIN win USING (topic, record_partition, record_offset)
  UNION ALL SELECT 'mentions', m.label, m.negative, m.neutral, m.positive FROM mentions m
    JOIN win USING (topic, record_partition, record_offset)
  UNION ALL SELECT 'authors', screen_name, negative, neutral, positive FROM win WHERE screen_name IS NOT NULL
),
tallied AS (SELECT board, label, """ + _MOOD_T + """ FROM boards GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY board ORDER BY total DESC, label) AS BIGINT) AS rank
           FROM tallied)
SELECT board, TIMESTAMP '2026-03-14 11:45:00' AS window_start, TIMESTAMP '2026-03-14 12:00:00' AS window_end,
       rank, label, total, negative, neutral, positive FROM ranked WHERE rank <= 10
UNION ALL
SELECT 'totals', TIMESTAMP '2026-03-14 11:45:00', TIMESTAMP '2026-03-14 12:00:00', NULL, NULL,
       CAST(count(*) AS BIGINT), CAST(coalesce(sum(negative), 0) AS BIGINT),
       CAST(coalesce(sum(neutral), 0) AS BIGINT), CAST(coalesce(sum(positive), 0) AS BIGINT) FROM win
"""


def all_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "record_verdicts": RECORD_VERDICTS,
        "english_gate": ENGLISH_GATE,
        "parse_posts": PARSE_POSTS,
        "post_event_time": POST_EVENT_TIME,
        "text_quarantine": TEXT_QUARANTINE,
        "lexicon_entries": LEXICON_ENTRIES,
        "post_sentences": POST_SENTENCES,
        "sentence_sentiments": SENTENCE_SENTIMENTS,
        "post_main_sentiment": POST_MAIN_SENTIMENT,
        "scored_posts": SCORED_POSTS,
        "post_tokens": POST_TOKENS,
        "hashtag_occurrences": HASHTAG_OCCURRENCES,
        "mention_occurrences": MENTION_OCCURRENCES,
        "hashtag_mood_totals": HASHTAG_MOOD_TOTALS,
        "mention_mood_totals": MENTION_MOOD_TOTALS,
        "author_mood_totals": AUTHOR_MOOD_TOTALS,
        "overall_sentiment_totals": OVERALL_SENTIMENT_TOTALS,
        "hashtag_window_counts": HASHTAG_WINDOW_COUNTS,
        "mention_window_counts": MENTION_WINDOW_COUNTS,
        "author_window_counts": AUTHOR_WINDOW_COUNTS,
        "sentiment_window_totals": SENTIMENT_WINDOW_TOTALS,
        "top_hashtags": TOP_HASHTAGS,
        "top_mentions": TOP_MENTIONS,
        "top_authors": TOP_AUTHORS,
        "flagship_california_hashtags": FLAGSHIP_CALIFORNIA_HASHTAGS,
        "language_counts": LANGUAGE_COUNTS,
        "valid_boxes": VALID_BOXES,
        "followed_author_posts": FOLLOWED_AUTHOR_POSTS,
        "late_arrival_report": LATE_ARRIVAL_REPORT,
        "board_ranks": BOARD_RANKS,
        "arrival_time_boards": ARRIVAL_TIME_BOARDS,
        "trend_tally_backfill": TREND_TALLY_BACKFILL,
        "six_second_panes": SIX_SECOND_PANES,
        "sentiment_window_shares": SENTIMENT_WINDOW_SHARES,
        "posts_per_minute": POSTS_PER_MINUTE,
        "rising_hashtags": RISING_HASHTAGS,
        "author_mention_pairs": AUTHOR_MENTION_PAIRS,
        "post_main_sentiment_utf16": POST_MAIN_SENTIMENT_UTF16,
        "redelivery_dedup": REDELIVERY_DEDUP,
        "deduplicated_sentiment_totals": DEDUPLICATED_SENTIMENT_TOTALS,
        "verdict_minute_counts": VERDICT_MINUTE_COUNTS,
        "posts_in_boxes": POSTS_IN_BOXES,
        "box_sentiment_totals": BOX_SENTIMENT_TOTALS,
        "normalized_keywords": NORMALIZED_KEYWORDS,
        "keyword_match_posts": KEYWORD_MATCH_POSTS,
        "keyword_sentiment_totals": KEYWORD_SENTIMENT_TOTALS,
        "read_landed_posts": READ_LANDED_POSTS,
        "window_snapshot_as_of": WINDOW_SNAPSHOT_AS_OF,
    }
