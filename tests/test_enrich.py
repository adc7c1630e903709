"""Tests for the biography query on hand-built graphs and for its file and document outputs."""

import json
from itertools import islice

import pytest
from pyspark.errors import AnalysisException

from linernotes.plans.enrich import jobs, queries, sql
from linernotes.plans.enrich.biography import artist_facts
from linernotes.schemas import FACT_VARIABLES, TABLES
from linernotes.sources.tables import table_path
from tests.awkward import make_artist_triples, write_tables
from tests.compare import (
    assert_rows_equal,
    fetch_rows,
    read_json_lines,
    collect_sorted_rows,
)

LABELS = {"knownAs", "gender", "genre", "instrument", "birthplace"}


def decode_facts(document):
    """Yield fact tuples from a SPARQL bindings document, validating the format of each term."""
    parsed = json.loads(document)
    assert parsed["head"] == {"vars": list(FACT_VARIABLES.values())}
    for binding in parsed["results"]["bindings"]:
        values = {name: term.pop("value") for name, term in binding.items()}
        for name, term in binding.items():
            language = {"xml:lang": "en"} if name in LABELS else {}
            assert term == {"type": "uri" if name == "human" else "literal"} | language
        if "age" in values:
            values["age"] = int(values["age"], 10)
        yield tuple(values.get(name) for name in FACT_VARIABLES.values())


def make_sparql_result(head_var, *ids):
    bindings = [
        {"id": {"type": "literal", "value": id}, "extra": {"value": "x"}} for id in ids
    ]
    return {"head": {"vars": [head_var]}, "results": {"bindings": bindings}}


def test_artist_facts_filters_eligible_entities_and_cross_joins_values(spark):
    subclasses = [
        ("singer", "P279", "musician", None),
        ("musician", "P279", "Q483501", None),
    ]
    labels = [(term, "label", term.lower(), "en") for term in ("ROCK", "POP", "OBOE")]
    values = [
        ("P136", "ROCK"),
        ("P136", "POP"),
        ("P1303", "OBOE"),
        ("P742", "x"),
        ("P742", "y"),
    ]
    triples = [
        *subclasses,
        *labels,
        ("FOLK", "label", "folk", "en-gb"),
        *make_artist_triples(
            "multiple", "a", ("P27", "other"), ("P106", "singer"), *values
        ),
        *make_artist_triples("unlabelled", "b", ("P136", "FOLK"), ("P136", "POP")),
        *[
            (s, p, o.replace("Q483501", "singer"), lang)
            for s, p, o, lang in make_artist_triples("deep", "c")
        ],
        *[
            (s, p, o.replace("Q5", "band"), lang)
            for s, p, o, lang in make_artist_triples("band", "d")
        ],
        *[
            (s, p, o.replace("Q483501", "baker"), lang)
            for s, p, o, lang in make_artist_triples("baker", "e")
        ],
        *[row for row in make_artist_triples("stateless", "f") if row[1] != "P27"],
    ]
    facts = artist_facts(spark.createDataFrame(triples, TABLES["triples"]))
    expected = [
        ("a", genre, "oboe", name) for genre in ("rock", "pop") for name in "xy"
    ]
    expected += [("b", "pop", None, None), ("c", None, None, None)]
    assert_rows_equal(facts.select("id", "genre", "instrument", "pseudonym"), expected)


def test_high_fanout_entity_yields_full_cartesian_product(spark):
    values = [(p, f"{p} {n}") for p in ("P136", "P1303", "P742") for n in range(60)]
    triples = make_artist_triples("Q1", "a", *values) + [
        (o, "label", o, "en") for _, o in values
    ]
    facts = artist_facts(spark.createDataFrame(triples, TABLES["triples"]))
    assert facts.count() == facts.distinct().count() == 60**3


def test_enrich_files_writes_new_directory_and_omits_unbound_variables(spark, tmp_path):
    triples = make_artist_triples(
        "Q1", "a", ("label", "Łucja"), ("P569", "1990-01-01T00:00:00Z")
    )
    graph_path = table_path(write_tables(tmp_path, {"triples": triples}), "triples")
    input_dir = tmp_path / "lists"
    output_dir = tmp_path / "facts"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.enrich_files(spark, str(input_dir), graph_path, str(output_dir))

    input_dir.mkdir()
    (input_dir / "ids.txt").write_text(
        '"' + ", ".join(["a", "a", *["unknown"] * 58, "a"]) + '"'
    )
    jobs.enrich_files(
        spark, str(input_dir), graph_path, str(output_dir), current_year=2030
    )
    lines = read_json_lines(output_dir)
    assert all(line.pop("file_id").endswith("ids.txt") for line in lines)
    assert sorted(line.pop("batch_no") for line in lines) == [0, 1]
    fact = {
        "human": "Q1",
        "id": "a",
        "knownAs": "Łucja",
        "age": 40,
        "birth": triples[-1][2],
    }
    assert lines == [fact, fact]

    with pytest.raises(FileExistsError):
        jobs.enrich_files(spark, str(input_dir), graph_path, str(output_dir))


def test_merge_results_uses_first_valid_head_of_run(spark, tmp_path):
    # The truncated body and the error response are synthetic.
    responses = [
        make_sparql_result("first"),
        make_sparql_result("second", "Ł\n"),
        make_sparql_result("x", "b", "b"),
    ]
    bodies = [
        '{"head": {',
        *[json.dumps(response, indent=1) for response in responses],
        '{"error": "busy"}',
    ]
    rows = [(index * 10_000, 7, body) for index, body in enumerate(bodies)]
    results_path = table_path(
        write_tables(tmp_path, {"result_documents": rows}), "result_documents"
    )
    jobs.merge_results(spark, results_path, f"{tmp_path}/out")

    head, *lines = sorted(
        read_json_lines(tmp_path / "out/merged"), key=lambda line: line.get("seq", -1)
    )
    expected = make_sparql_result("first", "Ł\n", "b", "b")
    assert head == {"run_id": 7, "head": expected["head"]}
    assert [(line["run_id"], line["seq"]) for line in lines] == [(7, 0), (7, 1), (7, 2)]
    assert [line["binding"] for line in lines] == expected["results"]["bindings"]
    rejected = [
        (line["problem"], line["body"])
        for line in read_json_lines(tmp_path / "out" / "unreadable")
    ]
    assert_rows_equal(rejected, [("malformed", bodies[0]), ("no_bindings", bodies[-1])])
    with pytest.raises(FileExistsError):
        jobs.merge_results(spark, results_path, f"{tmp_path}/out")


def test_writes_one_merged_document_per_id_file(spark, tmp_path, awkward_dir):
    input_paths = [table_path(awkward_dir, name) for name in ("id_files", "triples")]
    jobs.enrich_to_documents(
        spark, *input_paths, f"{tmp_path}/out", 2021, layout="table"
    )
    documents = {
        int(file.stem): file.read_text("utf-8") for file in (tmp_path / "out").iterdir()
    }
    assert documents.keys() == {
        batch[0] for batch in fetch_rows(awkward_dir, sql.FIXED_SIZE_BATCHES)
    }
    expected_rows = fetch_rows(awkward_dir, sql.ENRICH_ID_FILES)
    for file_id, document in documents.items():
        facts = decode_facts(document)
        for batch_no in range(3):
            expected_batch = [
                row[2:] for row in expected_rows if row[:2] == (file_id, batch_no)
            ]
            assert_rows_equal(islice(facts, len(expected_batch)), expected_batch)
        assert next(facts, None) is None and json.loads(document)["file_id"] == file_id


def test_exported_documents_round_trip_landed_facts(spark, data_dir):
    decoded = []
    for file_id, binding_count, term_count, document in collect_sorted_rows(
        queries.encode_bindings_documents(spark, data_dir)
    ):
        facts = list(decode_facts(document))
        assert (binding_count, term_count) == (
            len(facts),
            sum(v is not None for f in facts for v in f),
        )
        decoded += [(file_id, *fact) for fact in facts]
    expected_sql = f"SELECT DISTINCT file_id, {sql.FACT_LIST} FROM landed_facts"
    assert_rows_equal(decoded, fetch_rows(data_dir, expected_sql))
