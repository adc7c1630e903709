"""DuckDB reference queries that compute the streaming services' final results over entire topics."""

from linernotes.plans.enrich.sql import (
    CSV_MESSAGE,
    CSV_PAYLOAD_ROWS,
    CSV_RECORD,
    FACTS_CTE,
)
from linernotes.plans.harvest.sql import APPEARANCES_CTE, RECORDS_CTE, SPLIT_TRIM_LIST
from linernotes.plans.view.sql import VIEW_OF

_IDS_CTE = "sent_ids AS (SELECT DISTINCT * FROM id_messages)"

_WINDOWS_CTE = f"""{_IDS_CTE},
placed AS (
    SELECT *, coalesce(msg_value, 'null') AS id,
           row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1 AS place
    FROM sent_ids),
windows AS (
    SELECT partition_id, place // 60 AS window_no, count(*) = 60 AS emitted,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           list(id ORDER BY place) AS ids
    FROM placed GROUP BY partition_id, window_no),
looked_up AS (
    SELECT DISTINCT partition_id, window_no, '"' || ids[1] || '"' AS msg_key, unnest(ids) AS id
    FROM windows WHERE emitted)"""

_ARTISTS_CTE = """
parsed AS (SELECT DISTINCT *, try_cast(msg_value AS JSON) AS doc FROM artist_messages),
judged AS (
    SELECT *, CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN json_type(doc, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
                   ELSE 'landed' END AS status
    FROM parsed),
sent_records AS (
    SELECT partition_id, msg_offset, sent_at, doc ->> '$.id' AS id,
           CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
           CASE WHEN json_type(doc, '$.popularity') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.popularity' AS BIGINT) END AS popularity,
           CASE WHEN json_type(doc, '$.followers.total') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.followers.total' AS BIGINT) END AS followers,
           CASE WHEN json_type(doc, '$.genres') = 'ARRAY' THEN list_transform(
               json_extract(doc, '$.genres[*]'),
               lambda g: CASE WHEN json_type(g) = 'VARCHAR' THEN g ->> '$' END) END AS genres,
           CASE WHEN json_type(doc, '$.images') = 'ARRAY'
                THEN json_array_length(doc, '$.images')::INT END AS image_count
    FROM judged WHERE status = 'landed')"""

TOPIC_SOURCE = "SELECT DISTINCT * FROM id_messages"

INBOX_STREAM = SPLIT_TRIM_LIST

HARVEST_INBOX_STREAM = f"""
WITH {APPEARANCES_CTE}
SELECT *, id IN (SELECT id FROM records)
          AND seq = min(seq) OVER (PARTITION BY request_id, id) AS record_sent
FROM appeared"""

STREAM_ENRICH = f"""
WITH RECURSIVE {FACTS_CTE}, {_WINDOWS_CTE}
SELECT partition_id, window_no, msg_key, {CSV_MESSAGE} AS msg_value
FROM looked_up LEFT JOIN (SELECT id, {CSV_RECORD} AS record FROM facts) USING (id)
GROUP BY partition_id, window_no, msg_key"""

ENRICH_ID_STREAM = f"""
WITH RECURSIVE {FACTS_CTE}, {_WINDOWS_CTE}
SELECT partition_id, window_no, msg_key, nullif(human, '') AS human, nullif(f.id, '') AS id,
       nullif(known_as, '') AS known_as, age, nullif(gender, '') AS gender,
       nullif(genre, '') AS genre, nullif(instrument, '') AS instrument,
       nullif(pseudonym, '') AS pseudonym, nullif(birth, '') AS birth, nullif(death, '') AS death,
       nullif(birthplace, '') AS birthplace
FROM (SELECT DISTINCT partition_id, window_no, msg_key FROM looked_up)
     LEFT JOIN (SELECT * FROM looked_up JOIN facts USING (id)) f
     USING (partition_id, window_no, msg_key)"""

LAND_ARTIST_MESSAGES = f"""
WITH {_ARTISTS_CTE}
SELECT partition_id, msg_offset, status, id, name, popularity, followers, genres, image_count
FROM judged LEFT JOIN sent_records USING (partition_id, msg_offset)"""

LAND_FACT_MESSAGES = CSV_PAYLOAD_ROWS

LAND_TOPICS = f"""
WITH {_ARTISTS_CTE}
SELECT id, count(*) FILTER (is_artist) AS artist_lines,
       count(*) FILTER (NOT is_artist) AS fact_lines
FROM (SELECT id, true AS is_artist FROM sent_records
      UNION ALL SELECT id, false FROM ({CSV_PAYLOAD_ROWS}))
GROUP BY id"""

ID_COUNT_WINDOWS = f"WITH {_WINDOWS_CTE} SELECT * FROM windows"

COUNT_WINDOW = f"WITH {_WINDOWS_CTE} SELECT partition_id, window_no, ids FROM windows WHERE emitted"

ID_WINDOWS_WITH_TIMEOUT = f"""
WITH RECURSIVE {_WINDOWS_CTE},
ahead AS (
    SELECT partition_id, place, sent_at, list(sent_at) OVER sixty AS times,
           list(msg_offset) OVER sixty AS offsets
    FROM placed
    WINDOW sixty AS (PARTITION BY partition_id ORDER BY place
                     ROWS BETWEEN CURRENT ROW AND 59 FOLLOWING)),
possible AS MATERIALIZED (
    SELECT partition_id, place,
           list_position([t > sent_at + INTERVAL 2 MINUTE FOR t IN times], true) AS too_late,
           CASE WHEN too_late IS NOT NULL THEN 'timeout' WHEN len(times) = 60 THEN 'full'
                ELSE 'open' END AS reason,
           coalesce(too_late - 1, len(times))::INT AS messages,
           offsets[1] AS first_offset, offsets[messages] AS last_offset
    FROM ahead),
chained AS (
    SELECT *, 0::BIGINT AS window_no FROM possible WHERE place = 0
    UNION ALL
    SELECT p.*, c.window_no + 1 FROM chained c
    JOIN possible p ON p.partition_id = c.partition_id AND p.place = c.place + c.messages)
SELECT partition_id, window_no, reason, messages, first_offset, last_offset FROM chained"""

STREAM_NEW_ARTIST_IDS = """
SELECT msg_value AS id FROM id_messages WHERE regexp_full_match(msg_value, '[0-9A-Za-z]{22}')
EXCEPT SELECT id FROM landed_facts"""

STREAM_LATEST_ARTISTS = f"""
WITH {_ARTISTS_CTE}
SELECT id, sent_at, name, popularity, followers FROM sent_records
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) = 1"""

TOPICS_TO_ARTIST_VIEW_STREAM = f"""
WITH {_ARTISTS_CTE},
versions AS (SELECT * REPLACE (struct_pack(total := followers) AS followers) FROM sent_records),
sent_facts AS ({CSV_PAYLOAD_ROWS})
{VIEW_OF.format(artists="versions", facts="sent_facts")}"""

STREAM_FOLLOWER_JUMPS = f"""
WITH {_ARTISTS_CTE}
SELECT partition_id, msg_offset, id, sent_at,
       lag(followers) OVER (
           PARTITION BY id ORDER BY sent_at, partition_id, msg_offset) AS followers_before,
       followers
FROM sent_records WHERE followers IS NOT NULL
QUALIFY followers_before > 0
        AND 5 * abs(followers::HUGEINT - followers_before) >= followers_before"""

STREAM_TRENDING_ARTISTS = f"""
WITH {_IDS_CTE}, {RECORDS_CTE},
counted AS (
    SELECT to_timestamp((floor(epoch(sent_at) / 21600) - unnest([0, 1, 2, 3])) * 21600)
               AS window_start,
           msg_value AS id
    FROM sent_ids WHERE msg_value <> '')
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, id))::INT AS rank,
       id, name, count(*) AS appearances
FROM counted LEFT JOIN records USING (id) GROUP BY window_start, id, name QUALIFY rank <= 20"""

STREAM_LOST_ARTIST_RECORDS = f"""
WITH {_IDS_CTE}, {_ARTISTS_CTE}
SELECT m.partition_id, m.msg_offset, m.msg_value AS id, min(r.sent_at) AS record_sent_at,
       count(r.id) = 0 AS lost
FROM sent_ids m LEFT JOIN sent_records r
     ON r.id = m.msg_value AND r.sent_at BETWEEN m.sent_at AND m.sent_at + INTERVAL 10 MINUTE
WHERE m.msg_value <> '' GROUP BY m.partition_id, m.msg_offset, m.msg_value"""

STREAM_HARVEST_BURSTS = f"""
WITH {_IDS_CTE},
gaps AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY partition_id ORDER BY sent_at)
                        + INTERVAL 60 SECOND AS starts
    FROM sent_ids),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY partition_id ORDER BY sent_at) AS burst
    FROM gaps)
SELECT partition_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages,
       count(DISTINCT nullif(msg_value, '')) AS distinct_ids
FROM numbered GROUP BY partition_id, burst"""
