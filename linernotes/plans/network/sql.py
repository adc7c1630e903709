"""Brute-force reference implementations of the network queries in DuckDB SQL."""

from linernotes.plans.harvest.sql import CREDITS_CTE

_EDGES_CTE = f"""{CREDITS_CTE},
edges AS (
    SELECT a.id AS src, b.id AS dst, count(DISTINCT (playlist_id, item_pos)) AS weight,
           count(DISTINCT playlist_id) AS playlists
    FROM credits a JOIN credits b USING (playlist_id, item_pos)
    WHERE a.id <> b.id GROUP BY a.id, b.id)"""

_SHARED_CTE = f"""{CREDITS_CTE},
held AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM members)"""

ARTIST_COLLABORATIONS = f"""
WITH {_EDGES_CTE}
SELECT src AS id_a, dst AS id_b, weight AS shared_items, playlists FROM edges WHERE src < dst"""

COLLABORATION_COMPONENTS = f"""
WITH RECURSIVE {_EDGES_CTE},
named(id, component_id) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM credits
    UNION ALL
    SELECT dst, min(n.component_id)
    FROM named n JOIN edges ON src = n.id JOIN recurring.named known ON known.id = dst
    WHERE n.component_id < known.component_id GROUP BY dst)
SELECT id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
       (SELECT count(*) FROM edges WHERE src = id) AS collaborators
FROM named"""

COLLABORATION_PAGERANK = f"""
WITH RECURSIVE {_EDGES_CTE},
nodes AS (
    SELECT src AS id, sum(weight)::BIGINT AS strength, count(*) OVER () AS n
    FROM edges GROUP BY src),
scores AS (
    SELECT id, 0 AS iteration, 1 / n AS score FROM nodes
    UNION ALL
    SELECT dst, iteration + 1, 0.15 / n + 0.85 * sum(score * weight / strength)
    FROM scores JOIN nodes USING (id) JOIN edges ON src = id
    WHERE iteration < 20 GROUP BY dst, iteration, n)
SELECT id, strength, score FROM scores JOIN nodes USING (id) WHERE iteration = 20"""

COLLABORATION_DISTANCE = f"""
WITH RECURSIVE {_EDGES_CTE},
reached(id, distance, via_id) USING KEY (id) AS (
    (SELECT id, 0, NULL::VARCHAR FROM credits GROUP BY id ORDER BY count(*) DESC, id LIMIT 1)
    UNION ALL
    SELECT dst, distance + 1, min(src) FROM reached JOIN edges ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.reached) GROUP BY dst, distance)
SELECT * FROM (SELECT DISTINCT id FROM credits) LEFT JOIN reached USING (id)"""

RELATED_ARTISTS = f"""
WITH {_SHARED_CTE},
pairs AS (
    SELECT a.id, b.id AS related_id, count(*) AS shared_playlists,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM held a JOIN held b USING (playlist_id) WHERE a.id <> b.id
    GROUP BY a.id, b.id, a.n, b.n HAVING count(*) >= 3)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY similarity DESC, related_id))::INT AS rank,
       related_id, shared_playlists, similarity
FROM pairs QUALIFY rank <= 10"""

FREQUENT_ARTIST_SETS = f"""
WITH {_SHARED_CTE},
shares AS (
    SELECT playlist_id, id, count(DISTINCT playlist_id) OVER () AS total, n / total AS share
    FROM held QUALIFY n >= 20),
pairs AS (
    SELECT playlist_id, a.id AS id_a, b.id AS id_b, a.share * b.share * a.total AS expected
    FROM shares a JOIN shares b USING (playlist_id) WHERE a.id < b.id
    QUALIFY count(*) OVER (PARTITION BY a.id, b.id) >= 20)
SELECT id_a, id_b, '' AS id_c, 2 AS set_size, count(*) AS support, count(*) / max(expected) AS lift
FROM pairs GROUP BY id_a, id_b
UNION ALL
SELECT id_a, id_b, id, 3, count(*), count(*) / max(expected * share)
FROM pairs JOIN shares USING (playlist_id) WHERE id_b < id
GROUP BY id_a, id_b, id HAVING count(*) >= 20"""

NEAR_DUPLICATE_PLAYLISTS = f"""
WITH {CREDITS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY playlist_id) AS n FROM members QUALIFY n >= 5)
SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared_artists,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b USING (id) WHERE a.playlist_id < b.playlist_id
GROUP BY a.playlist_id, b.playlist_id, a.n, b.n HAVING similarity >= 0.8"""
