"""DuckDB SQL equivalents of the knowledge graph queries."""

from linernotes.plans.enrich.sql import GRAPH_CTE
from linernotes.plans.harvest.sql import CREDITS_CTE

_ANCESTORS_CTE = """
above AS (
    SELECT s AS node, o AS ancestor FROM triples WHERE p = 'P279'
    UNION SELECT node, o FROM above JOIN triples ON s = ancestor WHERE p = 'P279')"""

LOAD_GRAPH_SNAPSHOT = """
SELECT p, sum(copies)::BIGINT AS input_rows, count(*) AS statements, count(DISTINCT s) AS subjects,
       count(DISTINCT o) AS objects, count(DISTINCT s) FILTER (on_subject > 1) AS multi_valued,
       max(on_subject) AS max_per_subject
FROM (SELECT s, p, o, count(*) AS copies, count(*) OVER (PARTITION BY s, p) AS on_subject
      FROM triples GROUP BY s, p, o, lang)
GROUP BY p"""

ARTIST_CLASS_CLOSURE = """
WITH RECURSIVE below(node, depth) USING KEY (node) AS (
    SELECT 'Q483501', 0
    UNION ALL
    SELECT DISTINCT s, depth + 1 FROM below JOIN triples ON o = node
    WHERE p = 'P279' AND s NOT IN (SELECT node FROM recurring.below))
SELECT node, depth, count(DISTINCT s) AS holders
FROM below LEFT JOIN triples ON o = node AND p = 'P106'
GROUP BY node, depth"""

SUBCLASS_CYCLES = f"""
WITH RECURSIVE {GRAPH_CTE}, {_ANCESTORS_CTE}
SELECT a.node, min(a.ancestor) AS cycle_id, count(*) AS cycle_size,
       a.node IN (FROM classes) AS artistic
FROM above a JOIN above b ON b.node = a.ancestor AND b.ancestor = a.node
GROUP BY a.node"""

GENRE_HIERARCHY_ROLLUP = f"""
WITH RECURSIVE {GRAPH_CTE}, {_ANCESTORS_CTE},
direct AS (SELECT s, o AS node FROM triples WHERE p = 'P136' AND s IN (SELECT s FROM links)),
belongs AS (
    SELECT s, node AS genre, true AS is_direct FROM direct
    UNION ALL SELECT s, ancestor, false FROM direct JOIN above USING (node))
SELECT genre, (SELECT min(label) FROM english WHERE english.s = genre) AS label,
       count(DISTINCT s) FILTER (is_direct) AS direct_artists, count(DISTINCT s) AS total_artists
FROM belongs GROUP BY genre"""

ARTIST_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {GRAPH_CTE},
connected AS (
    SELECT id, id AS other FROM links
    UNION SELECT c.id, b.id FROM connected c JOIN links a ON a.id = c.other JOIN links b USING (s))
SELECT c.id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_ids,
       count(DISTINCT s) AS cluster_entities, count(*) FILTER (other = c.id) AS own_entities
FROM connected c JOIN links l ON l.id = c.other GROUP BY c.id"""

ENRICHMENT_FUNNEL = f"""
WITH RECURSIVE {GRAPH_CTE}, {CREDITS_CTE},
tested AS (
    SELECT s, id, CASE WHEN s NOT IN (FROM humans) THEN 1 WHEN s NOT IN (FROM citizens) THEN 2
                       WHEN s NOT IN (FROM artistic) THEN 3 ELSE 4 END AS stage
    FROM links)
SELECT id, count(s) AS entities,
       coalesce(['not_human', 'no_country', 'no_artistic_occupation', 'eligible'][max(stage)],
                'no_entity') AS outcome,
       first(s ORDER BY stage DESC, s) AS entity
FROM (SELECT DISTINCT id FROM credits) LEFT JOIN tested USING (id) GROUP BY id"""

FACT_FANOUT_FORECAST = f"""
WITH RECURSIVE {GRAPH_CTE},
sizes AS (
    SELECT s, p, count(*) AS n
    FROM (SELECT s, p FROM literals WHERE p IN ('P1902', 'P742', 'P569', 'P570')
          UNION ALL SELECT s, p FROM labelled WHERE p IN ('P21', 'P136', 'P1303', 'P19')
          UNION ALL SELECT s, 'label' FROM english)
    WHERE s IN (SELECT s FROM links) GROUP BY s, p)
SELECT s AS entity, max(if(p = 'P136', n, 0)) AS genres, max(if(p = 'P1303', n, 0)) AS instruments,
       max(if(p = 'P742', n, 0)) AS pseudonyms, product(n)::BIGINT AS fact_rows
FROM sizes GROUP BY s"""

MISSING_ENGLISH_LABELS = f"""
WITH RECURSIVE {GRAPH_CTE}
SELECT t.p, t.o AS term, count(DISTINCT t.s) AS entities,
       list_sort(list_distinct(list(l.lang))) AS languages,
       first(l.o ORDER BY l.lang NOT LIKE 'en-%', l.lang, l.o) AS fallback
FROM triples t LEFT JOIN triples l ON l.s = t.o AND l.p = 'label' AND l.lang IS NOT NULL
WHERE t.p IN ('P21', 'P136', 'P1303', 'P19') AND t.s IN (SELECT s FROM links)
      AND t.o NOT IN (SELECT s FROM english)
GROUP BY t.p, t.o"""

AUDIT_LIFE_DATES = f"""
WITH RECURSIVE {GRAPH_CTE},
lives AS (
    SELECT h.s AS human, b.o AS birth, d.o AS death, b.year AS born, d.year AS died,
           CASE WHEN d.o IS NULL THEN 2021 ELSE d.year END - b.year AS age
    FROM humans h LEFT JOIN dates b ON b.s = h.s AND b.p = 'P569'
                  LEFT JOIN dates d ON d.s = h.s AND d.p = 'P570'
    WHERE h.s IN (SELECT s FROM links))
SELECT human, 'no_birth' AS problem FROM lives WHERE birth IS NULL
UNION SELECT human, 'several_births' FROM lives GROUP BY human HAVING count(DISTINCT birth) > 1
UNION SELECT human, 'several_deaths' FROM lives GROUP BY human HAVING count(DISTINCT death) > 1
UNION SELECT human, 'unreadable_birth' FROM lives WHERE birth IS NOT NULL AND born IS NULL
UNION SELECT human, 'unreadable_death' FROM lives WHERE death IS NOT NULL AND died IS NULL
UNION SELECT human, 'negative_age' FROM lives WHERE age < 0
UNION SELECT human, 'over_120' FROM lives WHERE age > 120"""

BAND_FACTS = f"""
WITH RECURSIVE {GRAPH_CTE}
SELECT l.s AS entity, id, (SELECT min(label) FROM english WHERE english.s = l.s) AS known_as,
       list_sort(list_distinct(list(if(p = 'P31', label, NULL)))) AS kinds,
       list_sort(list_distinct(list(if(p = 'P136', label, NULL)))) AS genres
FROM links l LEFT JOIN labelled USING (s)
WHERE l.s IN (SELECT s FROM triples WHERE p = 'P31') AND l.s NOT IN (FROM humans)
GROUP BY l.s, id"""
