"""DuckDB SQL equivalents of the enrichment queries. ``*_CTE`` constants are WITH clause parts."""

from linernotes.schemas import FACT_COLUMNS

FACT_LIST = ", ".join(FACT_COLUMNS)

GRAPH_CTE = """
classes AS (
    SELECT 'Q483501' AS node
    UNION SELECT s FROM triples JOIN classes ON o = node WHERE p = 'P279'),
links AS (SELECT DISTINCT s, o AS id FROM triples WHERE p = 'P1902'),
english AS (SELECT DISTINCT s, o AS label FROM triples WHERE p = 'label' AND lang = 'en'),
literals AS (SELECT DISTINCT s, p, o FROM triples),
labelled AS (SELECT DISTINCT t.s, t.p, e.label FROM triples t JOIN english e ON e.s = t.o),
dates AS (
    SELECT s, p, o, try_cast(regexp_extract(
        o, '^(-?[0-9]{4})-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$', 1) AS BIGINT) AS year
    FROM literals WHERE p IN ('P569', 'P570')),
humans AS (SELECT DISTINCT s FROM triples WHERE p = 'P31' AND o = 'Q5'),
citizens AS (SELECT s FROM triples WHERE p = 'P27'),
artistic AS (SELECT s FROM triples JOIN classes ON o = node WHERE p = 'P106')"""

FACTS_CTE = f"""{GRAPH_CTE},
facts AS (
    SELECT l.s AS human, l.id, k.label AS known_as,
           CASE WHEN d.o IS NULL THEN 2021 ELSE d.year END - b.year AS age,
           x.label AS gender, g.label AS genre, i.label AS instrument, n.o AS pseudonym,
           b.o AS birth, d.o AS death, c.label AS birthplace
    FROM links l
         LEFT JOIN english k ON k.s = l.s
         LEFT JOIN labelled x ON x.s = l.s AND x.p = 'P21'
         LEFT JOIN labelled g ON g.s = l.s AND g.p = 'P136'
         LEFT JOIN labelled i ON i.s = l.s AND i.p = 'P1303'
         LEFT JOIN labelled c ON c.s = l.s AND c.p = 'P19'
         LEFT JOIN literals n ON n.s = l.s AND n.p = 'P742'
         LEFT JOIN dates b ON b.s = l.s AND b.p = 'P569'
         LEFT JOIN dates d ON d.s = l.s AND d.p = 'P570'
    WHERE l.s IN (FROM humans) AND l.s IN (FROM citizens) AND l.s IN (FROM artistic))"""

LOOKUPS_CTE = """
id_tokens AS (
    SELECT file_id, (generate_subscripts(ids, 1) - 1)::INT AS pos, unnest(ids) AS id
    FROM (SELECT file_id, string_split(trim(body, '"'), ', ') AS ids
          FROM id_files WHERE trim(body, '"') <> '')),
asked AS (SELECT *, (pos // 60)::INT AS batch_no FROM id_tokens)"""

CURRENT_FACTS_CTE = """
current_facts AS (
    SELECT * FROM landed_facts
    QUALIFY rank() OVER (PARTITION BY id ORDER BY landed_at DESC, file_id DESC) = 1)"""

CSV_HEADER = (
    "human,id,knownAs,age,gender,genre,instrument,pseudonym,birth,death,birthplace"
)

# CSV_RECORD encodes one fact; CSV_MESSAGE aggregates the ``record`` column into a message.
CSV_RECORD = rf"""array_to_string(list_transform(
    [{", ".join(f"{name}::VARCHAR" for name in FACT_COLUMNS)}],
    lambda v: CASE WHEN regexp_matches(v, '[",\r\n]') THEN '"' || replace(v, '"', '""') || '"'
                   ELSE coalesce(v, '') END), ',')"""
CSV_MESSAGE = rf"""'{CSV_HEADER}' || E'\r\n'
    || coalesce(string_agg(record || E'\r\n', '' ORDER BY record), '')"""

ARTIST_FACTS = f"WITH RECURSIVE {FACTS_CTE} SELECT * FROM facts"

ENRICH_ID_FILES = f"""
WITH RECURSIVE {FACTS_CTE}, {LOOKUPS_CTE}
SELECT DISTINCT file_id, batch_no::BIGINT AS batch_no, {FACT_LIST}
FROM asked JOIN facts USING (id)"""

GRAPH_REQUEST_BATCHES = f"""
WITH {LOOKUPS_CTE}
SELECT file_id, batch_no, count(*)::INT AS id_count,
       string_agg('"' || id || '"', ' ' ORDER BY pos) AS id_values,
       count(DISTINCT id)::INT AS distinct_ids,
       (count(DISTINCT id) FILTER (first_batch < batch_no))::INT AS seen_before
FROM (SELECT *, min(batch_no) OVER (PARTITION BY file_id, id) AS first_batch FROM asked)
GROUP BY file_id, batch_no"""

MERGE_RESULT_DOCUMENTS = """
WITH parsed AS (SELECT doc_id, run_id, try_cast(body AS JSON) AS doc FROM result_documents),
lists AS (
    SELECT doc_id, run_id, json_extract(doc, '$.results.bindings[*]') AS bindings FROM parsed),
bound AS (
    SELECT doc_id, run_id, generate_subscripts(bindings, 1) AS pos, unnest(bindings) AS b FROM lists
    WHERE len(list_filter(bindings, lambda x: json_type(x) IS DISTINCT FROM 'OBJECT')) = 0)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY doc_id, pos) - 1 AS seq, doc_id,
       b ->> '$.human.value' AS human, b ->> '$.id.value' AS id,
       b ->> '$.knownAs.value' AS known_as,
       try_cast(regexp_extract(b ->> '$.age.value', '^-?[0-9]{1,18}$') AS BIGINT) AS age,
       b ->> '$.gender.value' AS gender, b ->> '$.genre.value' AS genre,
       b ->> '$.instrument.value' AS instrument, b ->> '$.pseudonym.value' AS pseudonym,
       b ->> '$.birth.value' AS birth, b ->> '$.death.value' AS death,
       b ->> '$.birthplace.value' AS birthplace
FROM bound"""

ENCODE_FACT_CSV = f"""
SELECT file_id, records, strlen(csv) AS csv_bytes, csv
FROM (SELECT file_id, count(*) AS records, {CSV_MESSAGE} AS csv
      FROM (SELECT DISTINCT file_id, {CSV_RECORD} AS record FROM landed_facts)
      GROUP BY file_id)"""

ENRICHMENT_BACKLOG = """
SELECT *, queue_pos // 60 AS batch_no
FROM (SELECT msg_value AS id, count(*) AS messages, min(sent_at) AS first_sent,
             row_number() OVER (ORDER BY count(*) DESC, msg_value) - 1 AS queue_pos
      FROM (SELECT DISTINCT * FROM id_messages)
      WHERE regexp_full_match(msg_value, '[0-9A-Za-z]{22}')
            AND msg_value NOT IN (SELECT id FROM landed_facts)
      GROUP BY msg_value)"""

STALE_FACT_CHANGES = f"""
WITH RECURSIVE {FACTS_CTE}, {CURRENT_FACTS_CTE},
sides AS (
    SELECT 'added' AS change, {FACT_LIST} FROM facts WHERE id IN (SELECT id FROM landed_facts)
    UNION ALL SELECT 'removed', {FACT_LIST} FROM current_facts)
SELECT id, field, value, min(change) AS change
FROM sides UNPIVOT (value FOR field IN (
    human, known_as, gender, genre, instrument, pseudonym, birth, death, birthplace))
WHERE value <> ''
GROUP BY id, field, value HAVING count(DISTINCT change) = 1"""

TRIPLE_PATTERN = "SELECT s, o FROM triples WHERE p = 'P31' AND o = 'Q5'"

LANGUAGE_FILTER = "SELECT s, o AS label FROM triples WHERE p = 'label' AND lang = 'en'"

VALUES_JOIN = f"""
WITH RECURSIVE {GRAPH_CTE}, {LOOKUPS_CTE} SELECT * FROM links WHERE id IN (SELECT id FROM asked)"""

STAR_PATTERN_JOIN = f"""
WITH RECURSIVE {GRAPH_CTE}
SELECT s, id, c.o AS country, w.o AS occupation
FROM humans JOIN links USING (s) JOIN literals c USING (s) JOIN literals w USING (s)
WHERE c.p = 'P27' AND w.p = 'P106'"""

EXISTS_SEMI_JOIN = (
    f"WITH RECURSIVE {GRAPH_CTE} SELECT * FROM links WHERE s IN (FROM citizens)"
)

SUBCLASS_CLOSURE = f"WITH RECURSIVE {GRAPH_CTE} SELECT * FROM classes"

OCCUPATION_FILTER = (
    f"WITH RECURSIVE {GRAPH_CTE} SELECT * FROM links WHERE s IN (FROM artistic)"
)

OPTIONAL_LITERAL = f"""
WITH RECURSIVE {GRAPH_CTE}
SELECT l.s, id, n.o AS pseudonym, b.o AS birth, d.o AS death
FROM links l
     LEFT JOIN literals n ON n.s = l.s AND n.p = 'P742'
     LEFT JOIN literals b ON b.s = l.s AND b.p = 'P569'
     LEFT JOIN literals d ON d.s = l.s AND d.p = 'P570'"""

OPTIONAL_OWN_LABEL = f"""
WITH RECURSIVE {GRAPH_CTE} SELECT s, id, label AS known_as FROM links LEFT JOIN english USING (s)"""

OPTIONAL_LINKED_LABEL = f"""
WITH RECURSIVE {GRAPH_CTE}
SELECT l.s, id, x.label AS gender, g.label AS genre, i.label AS instrument, c.label AS birthplace
FROM links l
     LEFT JOIN labelled x ON x.s = l.s AND x.p = 'P21'
     LEFT JOIN labelled g ON g.s = l.s AND g.p = 'P136'
     LEFT JOIN labelled i ON i.s = l.s AND i.p = 'P1303'
     LEFT JOIN labelled c ON c.s = l.s AND c.p = 'P19'"""

DISTINCT_SOLUTIONS = f"""
WITH RECURSIVE {FACTS_CTE}, {LOOKUPS_CTE} SELECT * FROM facts WHERE id IN (SELECT id FROM asked)"""

YEAR_OF_DATETIME = f"WITH RECURSIVE {GRAPH_CTE} SELECT * FROM dates"

AGE_IN_YEARS = f"""
WITH RECURSIVE {GRAPH_CTE}
SELECT h.s, b.o AS birth, d.o AS death,
       CASE WHEN d.o IS NULL THEN 2021 ELSE d.year END - b.year AS age
FROM humans h
     LEFT JOIN dates b ON b.s = h.s AND b.p = 'P569'
     LEFT JOIN dates d ON d.s = h.s AND d.p = 'P570'"""

UNWRAP_SPLIT_LIST = f"WITH {LOOKUPS_CTE} SELECT * FROM id_tokens"

QUOTE_JOIN_IDS = f"SELECT file_id, batch_no, id_values FROM ({GRAPH_REQUEST_BATCHES})"

FIXED_SIZE_BATCHES = f"""
WITH {LOOKUPS_CTE} SELECT file_id, batch_no, list(id ORDER BY pos) AS ids FROM asked GROUP BY ALL"""

CSV_ENCODE = f"""
WITH RECURSIVE {FACTS_CTE}, {LOOKUPS_CTE},
keyed AS (
    SELECT DISTINCT file_id, batch_no, id,
           '"' || first(id) OVER (PARTITION BY file_id, batch_no ORDER BY pos) || '"' AS msg_key
    FROM asked)
SELECT file_id, batch_no, msg_key, {CSV_MESSAGE} AS msg_value
FROM keyed LEFT JOIN (SELECT id, {CSV_RECORD} AS record FROM facts) USING (id)
GROUP BY file_id, batch_no, msg_key"""

TOPIC_SINK_FACTS = CSV_ENCODE

_CSV_FIELD = r'("([^"]|"")*"|[^",\n]*)'

CSV_PAYLOAD_ROWS = rf"""
WITH readable AS (
    SELECT DISTINCT partition_id, msg_offset, list_filter(
        regexp_extract_all(msg_value || E'\r\n', '(("[^"]*"|[^"\n])*?)\r?\n', 1),
        lambda line: line <> '')[2:] AS lines
    FROM fact_messages
    WHERE regexp_full_match(msg_value, '{CSV_HEADER}(\r?\n{_CSV_FIELD}(,{_CSV_FIELD})*)*')),
split AS (
    SELECT partition_id, msg_offset, record_no, list_transform(
        regexp_extract_all(line || ',', '{_CSV_FIELD},', 1),
        lambda v: nullif(CASE WHEN v[1] = '"' THEN replace(v[2:-2], '""', '"') ELSE v END, '')) AS f
    FROM (SELECT *, generate_subscripts(lines, 1)::INT AS record_no, unnest(lines) AS line
          FROM readable))
SELECT partition_id, msg_offset, record_no, f[1] AS human, f[2] AS id, f[3] AS known_as,
       try_cast(f[4] AS BIGINT) AS age, f[5] AS gender, f[6] AS genre, f[7] AS instrument,
       f[8] AS pseudonym, f[9] AS birth, f[10] AS death, f[11] AS birthplace
FROM split
WHERE len(f) = 11 AND f[1] IS NOT NULL AND f[2] IS NOT NULL
      AND regexp_full_match(coalesce(f[4], '0'), '-?[0-9]{{1,18}}')"""
