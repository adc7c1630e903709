"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linernotes.plans.enrich import jobs as enrich
from linernotes.plans.graph import snapshot
from linernotes.plans.harvest import jobs as harvest
from linernotes.plans.sketches import jobs as sketches
from linernotes.plans.view import jobs as view
from linernotes.queries import run_query
from linernotes.session import build_session
from linernotes.streaming import (
    artists,
    bursts,
    chain,
    jumps,
    landing,
    lost_records,
    services,
    trending,
    windows,
)

Jobs = Sequence[Callable[..., Any]]

DESCRIPTION = "Music metadata jobs for Spark."
JOBS: Jobs = (
    harvest.harvest,
    harvest.harvest_files,
    harvest.merge_catalog,
    harvest.publish_catalog,
    snapshot.load_graph,
    enrich.enrich_files,
    enrich.enrich_to_documents,
    enrich.merge_results,
    view.build_view,
    view.playlists_to_view,
    view.refresh_view,
    view.publish_current_view,
    view.publish_history,
    view.compact_facts,
    view.publish_tables,
    sketches.sketch_days,
    sketches.summarise_graph_ids,
    services.watch_inbox,
    services.enrich_ids,
    chain.run_services,
    landing.land_artists,
    landing.land_facts,
    windows.window_ids,
    artists.forward_new_ids,
    artists.track_latest_artists,
    artists.maintain_view,
    jumps.track_followers,
    trending.track_trending,
    lost_records.track_lost_records,
    bursts.track_bursts,
    run_query,
)


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    type_args = get_args(annotation) or (annotation,)
    if get_origin(annotation) is Literal:
        return {"choices": type_args}
    if timedelta in type_args:
        return {
            "type": lambda text: timedelta(seconds=float(text)),
            "metavar": "SECONDS",
        }
    return {"type": int if int in type_args else str}


def _add_options(subparser: argparse.ArgumentParser, job: Callable[..., Any]) -> None:
    signature = inspect.signature(job)
    for parameter in list(signature.parameters.values())[1:]:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
            **_get_argument_kwargs(parameter.annotation),
        )
    if signature.return_annotation is StreamingQuery:
        help_text = "handle what has arrived, then stop"
        subparser.add_argument(
            "--once", dest="interval", action="store_const", help=help_text
        )
    if signature.return_annotation is DataFrame:
        subparser.add_argument(
            "--show", type=int, metavar="ROWS", help="print rows of the result"
        )


def build_parser(
    jobs: Jobs = JOBS, purpose: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="linernotes", description=purpose)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        name = job.__name__.replace("_", "-")
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, purpose: str = DESCRIPTION
) -> None:
    """Parse the arguments and run the selected job. Job exceptions propagate and end the process."""
    options = vars(build_parser(jobs, purpose).parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show", None)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif rows_to_show:
        result.show(rows_to_show, truncate=False)
