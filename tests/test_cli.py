"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from linernotes import cli
from linernotes.plans.graph.sql import BAND_FACTS
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help_text(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_use_parameter_types_and_defaults():
    parse = cli.build_parser().parse_args
    options = parse(
        "window-ids --id-topic a --output b --state c --size 5 --timeout 90".split()
    )
    assert (options.size, options.timeout) == (5, timedelta(seconds=90))

    path_options = (
        "inbox",
        "playlists",
        "catalog",
        "id-topic",
        "artist-topic",
        "state",
    )
    watch_args = ["watch-inbox", *[f"--{name}=somewhere" for name in path_options]]
    assert parse(watch_args).interval == "2 minutes"
    assert parse([*watch_args, "--once"]).interval is None


def test_runs_query_by_name(spark, tmp_path, awkward_dir):
    args = [
        "run-query",
        "--snapshots",
        awkward_dir,
        "--output",
        f"{tmp_path}/out",
        "--name",
    ]
    with pytest.raises(ValueError, match="band_facts"):
        cli.main([*args, "no_such_query"])
    cli.main([*args, "band_facts"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), BAND_FACTS, awkward_dir)
