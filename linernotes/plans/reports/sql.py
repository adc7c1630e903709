"""DuckDB SQL equivalents of the report queries."""

from linernotes.plans.enrich.sql import GRAPH_CTE
from linernotes.plans.harvest.sql import CREDITS_CTE, RECORDS_CTE
from linernotes.plans.view.sql import CURRENT_RECORDS_CTE

PLAYLIST_ARTIST_PROFILE = f"""
WITH {CREDITS_CTE}, {RECORDS_CTE},
people AS (
    SELECT id, id AS described, max(age) FILTER (age BETWEEN 0 AND 120) AS age,
           bool_or(gender = 'female') AS female, bool_or(gender <> '') AS gendered
    FROM landed_facts GROUP BY id)
SELECT playlist_id, count(id) AS artists, avg(popularity) AS mean_popularity,
       median(followers.total) AS median_followers, count(described) AS with_facts,
       avg(age) AS mean_age,
       count(*) FILTER (female) / nullif(count(*) FILTER (gendered), 0) AS female_share
FROM playlists LEFT JOIN members USING (playlist_id)
     LEFT JOIN records USING (id) LEFT JOIN people USING (id)
GROUP BY playlist_id"""

PLAYLIST_GENRE_MIX = f"""
WITH {CREDITS_CTE}, {RECORDS_CTE}
SELECT playlist_id,
       (row_number() OVER (PARTITION BY playlist_id ORDER BY count(*) DESC, genre))::INT AS rank,
       genre, count(*) AS credits, count(*) / total AS share
FROM (SELECT *, count(*) OVER (PARTITION BY playlist_id) AS total FROM credits)
     JOIN (SELECT DISTINCT id, unnest(genres) AS genre FROM records) USING (id)
WHERE genre <> ''
GROUP BY playlist_id, total, genre QUALIFY rank <= 3"""

BIRTHPLACE_PLAYLIST_SHARE = f"""
WITH {CREDITS_CTE}
SELECT birthplace, count(DISTINCT id) AS artists, count(*) AS credits,
       count(DISTINCT playlist_id) AS playlists, count(*) / max(total) AS credit_share,
       first(id ORDER BY own DESC, id) AS top_id
FROM (SELECT *, count(*) OVER () AS total, count(*) OVER (PARTITION BY id) AS own FROM credits)
     JOIN (SELECT DISTINCT id, birthplace FROM landed_facts WHERE birthplace <> '') USING (id)
GROUP BY birthplace"""

TOP_ARTISTS_PER_GENRE = f"""
WITH {CURRENT_RECORDS_CTE},
tagged AS (
    SELECT DISTINCT id, trim(lower(genre), ' ') AS genre
    FROM (SELECT id, unnest(genres) AS genre FROM current_records
          UNION ALL SELECT id, genre FROM landed_facts))
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY r.followers.total DESC, id))::INT AS rank,
       id, name, r.followers.total AS followers,
       count(*) OVER (PARTITION BY genre) AS genre_artists
FROM tagged JOIN current_records r USING (id)
WHERE genre <> '' AND r.followers.total IS NOT NULL QUALIFY rank <= 10"""

GENRE_CROSSWALK = """
WITH pairs AS (
    SELECT * FROM (SELECT DISTINCT id, unnest(genres) AS catalog_genre FROM landed_artists)
             JOIN (SELECT DISTINCT id, genre AS graph_genre FROM landed_facts) USING (id)
    WHERE catalog_genre <> '' AND graph_genre <> ''),
sized AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY catalog_genre)
              + count(DISTINCT id) OVER (PARTITION BY graph_genre) AS sizes
    FROM pairs)
SELECT catalog_genre, graph_genre, count(*) AS shared_artists,
       count(*) / (sizes - count(*)) AS similarity
FROM sized GROUP BY catalog_genre, graph_genre, sizes
QUALIFY row_number() OVER (PARTITION BY catalog_genre ORDER BY similarity DESC, graph_genre) = 1"""

GENRE_INSTRUMENT_AFFINITY = """
WITH pairs AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY genre) AS in_genre,
           count(DISTINCT id) OVER (PARTITION BY instrument) / count(DISTINCT id) OVER () AS usual
    FROM (SELECT DISTINCT id, genre FROM landed_facts WHERE genre <> '')
         JOIN (SELECT DISTINCT id, instrument FROM landed_facts WHERE instrument <> '') USING (id))
SELECT genre, instrument, count(*) AS artists, count(*) / in_genre AS share,
       count(*) / in_genre / usual AS lift
FROM pairs GROUP BY genre, instrument, in_genre, usual"""

ARTIST_DEMOGRAPHICS_CUBE = rf"""
WITH {CURRENT_RECORDS_CTE},
cells AS (
    SELECT id, coalesce(nullif(genre, ''), 'unknown') AS genre,
           coalesce(nullif(gender, ''), 'unknown') AS gender,
           CASE WHEN regexp_full_match(birth, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN birth[:3] || '0s' ELSE 'unknown' END AS decade
    FROM landed_facts),
cubed AS (SELECT * FROM cells GROUP BY id, CUBE (genre, gender, decade))
SELECT coalesce(nullif(concat_ws(',', if(c.genre IS NULL, NULL, 'genre'),
                                 if(c.gender IS NULL, NULL, 'gender'),
                                 if(c.decade IS NULL, NULL, 'decade')), ''), 'none') AS grouped_by,
       coalesce(c.genre, 'all') AS genre, coalesce(c.gender, 'all') AS gender,
       coalesce(c.decade, 'all') AS decade, count(*) AS artists,
       sum(coalesce(r.followers.total, 0))::BIGINT AS followers
FROM cubed c JOIN current_records r USING (id) GROUP BY c.genre, c.gender, c.decade"""

ARTISTS_BY_COUNTRY = f"""
WITH RECURSIVE {GRAPH_CTE}, {RECORDS_CTE}
SELECT country, (SELECT min(label) FROM english WHERE s = country) AS label, count(*) AS artists,
       sum(coalesce(records.followers.total, 0))::BIGINT AS followers,
       avg(popularity) AS mean_popularity
FROM (SELECT DISTINCT id, o AS country FROM links JOIN humans USING (s) JOIN triples USING (s)
      WHERE p = 'P27')
     JOIN records USING (id)
GROUP BY country"""

ARTIST_AGES_BY_GENRE = """
WITH marked AS (
    SELECT *, coalesce(death <> '', false) AS has_death,
           bool_or(has_death) OVER (PARTITION BY human) AS deceased
    FROM landed_facts),
aged AS (
    SELECT human, deceased, max(age) AS age FROM marked
    WHERE age BETWEEN 0 AND 120 AND has_death = deceased GROUP BY human, deceased)
SELECT genre, deceased, count(*) AS people, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS mean_age, median(age) AS median_age
FROM aged JOIN (SELECT DISTINCT human, genre FROM landed_facts WHERE genre <> '') USING (human)
GROUP BY genre, deceased"""

WEEKLY_FOLLOWER_GROWTH = """
WITH weekly AS (
    SELECT id, date_trunc('week', make_timestamp(epoch_us(landed_at)))::DATE AS week_start,
           last(followers.total ORDER BY landed_at, line_id) AS followers
    FROM landed_artists a WHERE id IS NOT NULL AND a.followers.total IS NOT NULL GROUP BY ALL)
SELECT w.*, w.followers - b.followers AS gain, gain / nullif(b.followers, 0) AS growth,
       CASE WHEN gain IS NOT NULL
            THEN rank() OVER (PARTITION BY w.week_start ORDER BY gain DESC) END AS gain_rank
FROM weekly w LEFT JOIN weekly b ON b.id = w.id AND b.week_start = w.week_start - 7"""

TOPIC_DELIVERY_AUDIT = """
WITH sent AS (
    SELECT *, count(*) AS copies
    FROM (SELECT 'id_messages' AS topic, * FROM id_messages
          UNION ALL SELECT 'artist_messages', * FROM artist_messages
          UNION ALL SELECT 'fact_messages', * FROM fact_messages)
    GROUP BY ALL),
timed AS (
    SELECT *, max(sent_at) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS latest
    FROM sent)
SELECT topic, partition_id, count(*) AS messages, (sum(copies) - count(*))::BIGINT AS redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - count(*) AS missing_offsets,
       count(*) FILTER (coalesce(msg_value, '') = '') AS empty_values,
       count(*) FILTER (sent_at < latest - INTERVAL 2 MINUTE) AS late_messages
FROM timed GROUP BY topic, partition_id"""

APPEARANCES_WITH_RECORD_ASOF = """
SELECT partition_id, msg_offset, msg_value AS id, line_id, popularity, followers.total AS followers
FROM (SELECT DISTINCT * FROM id_messages WHERE msg_value <> '') m
     ASOF LEFT JOIN (
         SELECT * FROM landed_artists
         QUALIFY row_number() OVER (PARTITION BY id, landed_at ORDER BY line_id DESC) = 1) a
     ON a.id = m.msg_value AND a.landed_at <= m.sent_at"""

INFER_ARTIST_SCHEMA = """
WITH RECURSIVE nodes AS (
    SELECT DISTINCT partition_id, msg_offset, sent_at, NULL::VARCHAR AS path,
           try_cast(msg_value AS JSON) AS doc
    FROM artist_messages WHERE json_type(try_cast(msg_value AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT partition_id, msg_offset, sent_at,
           if(json_type(doc) = 'ARRAY', n.path || '[]', concat_ws('.', n.path, child.key)),
           coalesce(child.value, 'null'::JSON)
    FROM nodes n, json_each(n.doc) child WHERE json_type(doc) IN ('OBJECT', 'ARRAY'))
SELECT path,
       CASE WHEN json_type(doc) = 'VARCHAR' THEN 'string'
            WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(doc)) END AS json_type,
       count(DISTINCT (partition_id, msg_offset)) AS messages,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM nodes WHERE path IS NOT NULL GROUP BY ALL"""

ID_WINDOW_WAITS = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1 AS place
    FROM (SELECT DISTINCT * FROM id_messages)),
windows AS (
    SELECT partition_id, count(*) AS size, epoch_us(max(sent_at) - min(sent_at)) / 1e6 AS took
    FROM placed GROUP BY partition_id, place // 60)
SELECT partition_id, count(*) FILTER (size = 60) AS full_windows,
       avg(took) FILTER (size = 60) AS mean_fill_seconds,
       max(took) FILTER (size = 60) AS max_fill_seconds,
       coalesce(max(size) FILTER (size < 60), 0) AS waiting_ids
FROM windows GROUP BY partition_id"""

STALE_ARTIST_RECORDS = f"""
WITH {RECORDS_CTE}, {CURRENT_RECORDS_CTE}
SELECT r.id, reply_id, if(c.id IS NULL, 'missing', 'outdated') AS status,
       list_sort(list_distinct([
           if(r.followers.total IS DISTINCT FROM c.followers.total, 'followers', NULL),
           if(r.genres IS DISTINCT FROM c.genres, 'genres', NULL),
           if(r.name IS DISTINCT FROM c.name, 'name', NULL),
           if(r.popularity IS DISTINCT FROM c.popularity, 'popularity', NULL)])) AS differing
FROM records r LEFT JOIN current_records c ON c.id = r.id
WHERE c.id IS NULL OR len(differing) > 0"""
