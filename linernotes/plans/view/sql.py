"""DuckDB SQL equivalents of the view queries. Names ending in ``_CTE`` are WITH clause fragments."""

from linernotes.plans.enrich.sql import CURRENT_FACTS_CTE, FACT_LIST, FACTS_CTE
from linernotes.plans.harvest.sql import APPEARANCES_CTE

CURRENT_RECORDS_CTE = """
current_records AS (
    SELECT * FROM landed_artists WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1)"""

# Query templates with ``facts`` and ``artists`` as table name placeholders.
_BIOGRAPHIES_OF = """
SELECT DISTINCT id, wikidata_genres, age, birth, birthplace, death, gender, human, known_as,
       instruments
FROM {facts} JOIN (SELECT id, list_sort(list_distinct(list(genre))) AS wikidata_genres,
                          list_sort(list_distinct(list(instrument))) AS instruments
                   FROM {facts} GROUP BY id) USING (id)"""
VIEW_OF = f"""
SELECT v.id, b.* EXCLUDE (id), v.followers.total AS followers, genres AS spotify_genres, name,
       popularity
FROM (SELECT DISTINCT id, name, popularity, followers, genres FROM {{artists}}) v
     LEFT JOIN ({_BIOGRAPHIES_OF}) b ON b.id = v.id"""

ARTIST_VIEW = VIEW_OF.format(artists="landed_artists", facts="landed_facts")

PLAYLISTS_TO_ARTIST_VIEW = f"""
WITH RECURSIVE {APPEARANCES_CTE}, {FACTS_CTE},
harvested AS (SELECT * FROM records WHERE id IN (SELECT id FROM appeared))
{VIEW_OF.format(artists="harvested", facts="facts")}"""

REFRESH_ARTIST_VIEW = f"""
WITH old_artists AS (FROM landed_artists WHERE landed_at < TIMESTAMPTZ '2021-01-11 00:00:00+00'),
old_facts AS (FROM landed_facts WHERE landed_at < TIMESTAMPTZ '2021-01-11 00:00:00+00'),
old_view AS ({VIEW_OF.format(artists="old_artists", facts="old_facts")}),
new_view AS ({ARTIST_VIEW}),
kinds AS (
    SELECT id, 'before' AS kind FROM old_view
    UNION ALL SELECT id, 'after' FROM new_view
    UNION ALL SELECT id, 'removed' FROM (FROM old_view EXCEPT ALL FROM new_view)
    UNION ALL SELECT id, 'added' FROM (FROM new_view EXCEPT ALL FROM old_view))
SELECT id, CASE WHEN bool_or(kind = 'before') THEN 'update' ELSE 'insert' END AS change,
       count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'after') AS rows_after,
       count(*) FILTER (kind = 'removed') AS rows_removed,
       count(*) FILTER (kind = 'added') AS rows_added
FROM kinds WHERE id IS NOT NULL
GROUP BY id HAVING rows_removed + rows_added > 0"""

CURRENT_ARTIST_VIEW = f"""
WITH {CURRENT_RECORDS_CTE}, {CURRENT_FACTS_CTE},
described AS (
    SELECT id, list_sort(list_distinct(list(nullif(genre, '')) OVER person)) AS wikidata_genres,
           age, birth, birthplace, death, gender, human, known_as,
           list_sort(list_distinct(list(nullif(instrument, '')) OVER person)) AS instruments
    FROM current_facts
    WINDOW person AS (PARTITION BY id, human)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY human, known_as, birth, death, gender, birthplace, age) = 1)
SELECT r.id, d.* EXCLUDE (id), followers.total AS followers, genres AS spotify_genres, name,
       popularity
FROM current_records r LEFT JOIN described d ON d.id = r.id"""

ARTIST_VERSION_HISTORY = """
WITH moments AS (
    SELECT id, landed_at, name, popularity, followers.total AS followers, genres
    FROM landed_artists WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, landed_at ORDER BY line_id DESC) = 1),
starts AS (
    SELECT * FROM moments
    QUALIFY lag((name, popularity, followers, genres)) OVER (PARTITION BY id ORDER BY landed_at)
            IS DISTINCT FROM (name, popularity, followers, genres))
SELECT id, (row_number() OVER timeline)::INT AS version_no, landed_at AS valid_from,
       lead(landed_at) OVER timeline AS valid_to, name, popularity, followers, genres
FROM starts WINDOW timeline AS (PARTITION BY id ORDER BY landed_at)"""

COMPACT_LANDED_FACTS = f"""
SELECT {FACT_LIST}, count(*) AS copies, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed
FROM landed_facts GROUP BY ALL"""

VIEW_ROW_AUDIT = """
WITH versions AS (SELECT DISTINCT id, name, popularity, followers, genres FROM landed_artists),
profiles AS (
    SELECT DISTINCT id, age, birth, birthplace, death, gender, human, known_as FROM landed_facts),
described AS (
    SELECT id, true AS is_version, to_json(versions) AS doc FROM versions
    UNION ALL SELECT id, false, to_json(profiles) FROM profiles),
varied AS (
    SELECT id, field FROM (SELECT *, unnest(json_keys(doc)) AS field FROM described)
    GROUP BY id, field HAVING count(DISTINCT json_extract(doc, field)::VARCHAR) > 1)
SELECT id, count(*) FILTER (is_version) AS versions, count(*) FILTER (NOT is_version) AS profiles,
       versions * greatest(profiles, 1) AS view_rows,
       CASE WHEN versions = 0 THEN 'orphan_facts' WHEN profiles = 0 THEN 'no_facts'
            ELSE 'matched' END AS status,
       (SELECT coalesce(list(field ORDER BY field), []) FROM varied WHERE id = d.id) AS "varying"
FROM described d WHERE id IS NOT NULL GROUP BY id"""

JOIN_ARTIST_PSEUDONYMS = r"""
SELECT id, coalesce(string_agg(kept, ' | ' ORDER BY kept), '') AS pseudonyms,
       count(kept)::INT AS pseudonym_count
FROM (SELECT DISTINCT id, if(regexp_matches(pseudonym, '[^\x00-\x20]'), pseudonym, NULL) AS kept
      FROM landed_facts)
GROUP BY id"""

JOIN_NON_BLANK = r"""
SELECT line_id, CASE WHEN genres IS NOT NULL THEN coalesce(array_to_string(
    list_filter(genres, lambda g: regexp_matches(g, '[^\x00-\x20]')), ', '), '') END AS genres
FROM landed_artists"""

DROP_COLUMNS = "SELECT age, birth, birthplace, death, gender, human, id, known_as FROM landed_facts"

STRUCT_FIELD = "SELECT line_id, followers.total AS followers, id FROM landed_artists"

RENAME_COLUMN = """
SELECT followers.total AS followers, genres AS spotify_genres, id, name, popularity
FROM landed_artists"""

DEDUP_ROWS = """
SELECT DISTINCT age, birth, birthplace, death, gender, genre, human, id, instrument, known_as,
       pseudonym
FROM landed_facts"""

DEDUP_PROJECTED = """
SELECT id, name, popularity, followers.href AS followers_href, followers.total AS followers, genres
FROM (SELECT DISTINCT id, name, popularity, followers, genres FROM landed_artists)"""

LEFT_JOIN_INSTRUMENTS = _BIOGRAPHIES_OF.format(facts="landed_facts")

LEFT_JOIN_PROFILE = f"SELECT * EXCLUDE (instruments) FROM ({LEFT_JOIN_INSTRUMENTS})"

COLLECT_GENRES = f"SELECT DISTINCT id, wikidata_genres FROM ({LEFT_JOIN_INSTRUMENTS})"

COLLECT_INSTRUMENTS = f"SELECT DISTINCT id, instruments FROM ({LEFT_JOIN_INSTRUMENTS})"

RIGHT_JOIN_CATALOG = f"""
SELECT c.id, b.* EXCLUDE (id), followers.total AS followers, genres AS spotify_genres, name,
       popularity, reply_id
FROM ({LEFT_JOIN_INSTRUMENTS}) b RIGHT JOIN artist_catalog c ON b.id = c.id"""

SINK_PARQUET_OVERWRITE = ARTIST_VIEW
