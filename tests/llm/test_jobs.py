"""Test that every corpus job runs from the CLI and that filter jobs can be chained."""

from linernotes import cli
from linernotes.llm.jobs import JOBS
from linernotes.llm.token_store import read_token_store
from linernotes.llm.warc import read_archives
from linernotes.sources.tables import table_path


def test_every_job_runs_and_filters_can_be_chained(spark, tmp_path, sample_dir):
    docs_path, pages_path, labels_path, benchmark_path = (
        table_path(sample_dir, name)
        for name in ("documents", "pages", "labels", "benchmark")
    )

    def run_job(job, **options):
        options["output"] = f"{tmp_path}/{job}"
        cli.main([job, *[f"--{name}={value}" for name, value in options.items()]], JOBS)
        return options["output"]

    def count_rows(path):
        return spark.read.parquet(path).count()

    archives_path = run_job(
        "dedup-archives", archives=run_job("archive-pages", pages=pages_path)
    )
    assert read_archives(spark, archives_path).count() == count_rows(
        run_job("extract-text", pages=pages_path)
    )
    assert count_rows(
        run_job("tag-languages", documents=docs_path, examples=docs_path)
    ) == count_rows(docs_path)
    assert count_rows(
        run_job("tag-toxicity", documents=docs_path, labels=labels_path)
    ) == count_rows(docs_path)

    filtered_path = run_job(
        "decontaminate", documents=docs_path, benchmark=benchmark_path
    )
    for job in ("filter-quality", "dedup-lines", "dedup-documents"):
        filtered_path = run_job(job, documents=filtered_path)
    store_path, packed_path = (
        run_job(job, documents=filtered_path, tokenizer="byte_bpe_50k.json")
        for job in ("store-tokens", "pack-tokens")
    )
    token_streams = [
        b"".join(row.ids for row in df.orderBy(df.columns[0]).collect())
        for df in (read_token_store(spark, store_path), spark.read.parquet(packed_path))
    ]
    assert (
        token_streams[0] == token_streams[1]
        and 0.6 < count_rows(filtered_path) / count_rows(docs_path) < 0.9
    )
    assert len(list(tmp_path.iterdir())) == len(JOBS)
