"""DuckDB SQL equivalents of the harvest queries. ``*_CTE`` constants are WITH clause fragments."""

CREDITS_CTE = """
tracks AS (
    SELECT playlist_id, generate_subscripts(items, 1) - 1 AS item_pos,
           unnest(items).track.artists AS artists
    FROM playlists),
credits AS (
    SELECT * FROM (
        SELECT playlist_id, item_pos::INT AS item_pos,
               (generate_subscripts(artists, 1) - 1)::INT AS artist_pos, unnest(artists).id AS id
        FROM tracks)
    WHERE id IS NOT NULL),
members AS (SELECT DISTINCT playlist_id, id FROM credits)"""

RECORDS_CTE = """
records AS (
    SELECT * FROM artist_catalog WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reply_id DESC) = 1)"""

TOKENS_CTE = r"""
tokens AS (
    SELECT request_id, (generate_subscripts(parts, 1) - 1)::INT AS pos,
           regexp_replace(unnest(parts), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS token
    FROM (SELECT request_id, string_split(body, ',') AS parts FROM inbox_files WHERE body <> ''))"""

APPEARANCES_CTE = f"""{CREDITS_CTE}, {RECORDS_CTE}, {TOKENS_CTE},
appeared AS (
    SELECT request_id,
           row_number() OVER (
               PARTITION BY request_id ORDER BY pos, item_pos, artist_pos) - 1 AS seq,
           playlist_id, id
    FROM tokens JOIN credits ON token = playlist_id)"""

_RECORD_COLUMNS = "id, reply_id, name, popularity, followers.total AS followers, genres"

HARVEST_ARTISTS = f"""
WITH {APPEARANCES_CTE}
SELECT request_id, id, count(*) AS appearances, reply_id, name, popularity,
       records.followers.total AS followers
FROM appeared LEFT JOIN records USING (id)
GROUP BY ALL"""

HARVEST_TO_FILES = f"""
WITH {APPEARANCES_CTE}
SELECT request_id, '"' || string_agg(a.id, ', ' ORDER BY seq) || '"' AS id_list,
       count(DISTINCT r.id) AS records
FROM appeared a LEFT JOIN records r ON a.id = r.id
GROUP BY request_id HAVING count(r.id) > 0"""

VALIDATE_INBOX_REQUESTS = f"""
WITH {TOKENS_CTE}
SELECT request_id, pos, token,
       CASE WHEN token = '' THEN 'empty'
            WHEN token IN (SELECT playlist_id FROM playlists) THEN 'found'
            WHEN regexp_full_match(token, 'spotify:playlist:[0-9A-Za-z]{{22}}') THEN 'unknown'
            ELSE 'malformed' END AS status,
       row_number() OVER (PARTITION BY request_id, token ORDER BY pos) > 1 AS repeated
FROM tokens"""

PLAYLIST_ARTIST_CREDITS = f"""
WITH {CREDITS_CTE}
SELECT *, (count(*) OVER (PARTITION BY playlist_id, item_pos))::INT AS track_artists FROM credits"""

HARVEST_RUN_REPORT = f"""
WITH {APPEARANCES_CTE}
SELECT request_id, t.*, a.*
FROM inbox_files f,
     LATERAL (SELECT count(*) AS tokens, count(playlist_id) AS playlists_found
              FROM tokens LEFT JOIN playlists ON token = playlist_id
              WHERE request_id = f.request_id AND token <> '') t,
     LATERAL (SELECT count(*) AS appearances, count(DISTINCT id) AS artists,
                     count(DISTINCT reply_id) AS catalogued, count(DISTINCT known) AS with_facts
              FROM appeared LEFT JOIN records USING (id)
                   LEFT JOIN (SELECT DISTINCT id, id AS known FROM landed_facts) USING (id)
              WHERE request_id = f.request_id) a"""

MERGE_CATALOG_REPLIES = f"""
WITH {RECORDS_CTE}
SELECT {_RECORD_COLUMNS}, replies
FROM records JOIN (SELECT id, count(*) AS replies FROM artist_catalog GROUP BY id) USING (id)"""

SKIP_EMPTY_PAYLOADS = "SELECT * FROM inbox_files WHERE length(body) > 0"

SPLIT_TRIM_LIST = f"WITH {TOKENS_CTE} SELECT * FROM tokens"

PLAYLIST_LOOKUP = f"""
WITH {CREDITS_CTE}, {TOKENS_CTE}
SELECT request_id, pos, playlist_id,
       coalesce(list(id ORDER BY item_pos, artist_pos) FILTER (id IS NOT NULL), []) AS ids
FROM tokens JOIN playlists ON token = playlist_id LEFT JOIN credits USING (playlist_id)
GROUP BY request_id, pos, playlist_id"""

PLAYLIST_ARTIST_IDS = f"WITH {CREDITS_CTE} SELECT * FROM credits"

UNION_PLAYLIST_IDS = f"WITH {APPEARANCES_CTE} SELECT * FROM appeared"

DISTINCT_IDS = f"""
WITH {APPEARANCES_CTE}
SELECT request_id, id, count(*) AS appearances, min(seq) AS seq FROM appeared GROUP BY ALL"""

LAST_RECORD_PER_KEY = f"WITH {RECORDS_CTE} SELECT {_RECORD_COLUMNS} FROM records"

ARTIST_LOOKUP = f"""
WITH {APPEARANCES_CTE}
SELECT {_RECORD_COLUMNS} FROM records WHERE id IN (SELECT id FROM appeared)"""

SINK_JSON_CREATE = LAST_RECORD_PER_KEY

SINK_ID_LIST = f"""
WITH {APPEARANCES_CTE}
SELECT request_id, '"' || string_agg(id, ', ' ORDER BY seq) || '"' AS id_list
FROM appeared GROUP BY request_id"""

TOPIC_SINK_IDS = f"""
WITH {APPEARANCES_CTE}
SELECT request_id, seq, NULL::VARCHAR AS msg_key, id AS msg_value FROM appeared"""

TOPIC_SINK_ARTISTS = f"""
WITH {APPEARANCES_CTE}
SELECT DISTINCT request_id, NULL::VARCHAR AS msg_key, id, name, followers.total AS followers
FROM appeared JOIN records USING (id)"""
