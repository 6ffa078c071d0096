"""The command line: run an ingest, a fleet of ingests, or one of the dataset jobs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from foliocut.records import MODES
from foliocut.streaming.fleet import Fleet
from foliocut.streaming.ingest import Ingest
from foliocut.streaming.job import LAYOUTS, SOURCE_KINDS, IngestJob

_JOB_PACKAGES = ("operators", "history", "audits", "reports", "plans", "streaming")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command in `arguments`, or in those of the process."""
    parser = _parser()
    options = parser.parse_args(arguments)
    try:
        options.command(options)
    except ValueError as error:
        parser.error(str(error))


def dataset_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs of every package's `queries` module, by name."""
    return jobs_in(
        *(import_module(f"foliocut.{package}.queries") for package in _JOB_PACKAGES)
    )


def jobs_in(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that the modules define, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foliocut", description=__doc__)
    commands = parser.add_subparsers(required=True)

    ingest = commands.add_parser(
        "ingest", help="profile or trim the new files of a source"
    )
    ingest.set_defaults(command=_ingest)
    ingest.add_argument(
        "--source", required=True, help="the folder or file store to read"
    )
    ingest.add_argument("--table", required=True, help="the name of the metadata table")
    ingest.add_argument(
        "--state-dir", required=True, help="holds the table and its checkpoint"
    )
    ingest.add_argument("--mode", choices=MODES, help="profile by default")
    ingest.add_argument(
        "--max-pages", type=int, help="the pages that a copy keeps; 10 by default"
    )
    ingest.add_argument("--output-dir", help="where copies go")
    ingest.add_argument("--subfolder", help="a folder inside the output folder")
    ingest.add_argument(
        "--layout", choices=LAYOUTS, help="keep folders (default) or only names"
    )
    ingest.add_argument(
        "--version", type=int, help="raise it to redo everything in a new table"
    )
    ingest.add_argument("--source-kind", choices=SOURCE_KINDS, help="folder by default")
    ingest.add_argument(
        "--max-files-per-batch", type=int, help="commit a backlog in small steps"
    )
    ingest.add_argument(
        "--parallel-batches", type=int, help="batches side by side; 1 by default"
    )
    ingest.add_argument(
        "--batches-per-task", type=int, help="batches in turn; 1 by default"
    )
    ingest.add_argument(
        "--mount", help="a folder above the source to leave out of paths"
    )
    ingest.add_argument(
        "--report-limit", action="store_true", help="record the limit, not pages"
    )
    ingest.add_argument(
        "--repair", action="store_true", help="accept PDFs with a broken index"
    )
    ingest.add_argument(
        "--poll-seconds", type=_seconds, help="keep running and poll this often"
    )
    ingest.add_argument(
        "--reset-checkpoint", action="store_true", help="append everything again"
    )

    fleet = commands.add_parser("fleet", help="run every job of a settings table")
    fleet.set_defaults(command=_fleet)
    fleet.add_argument(
        "--data-dir", required=True, help="holds job_settings and storage_volumes"
    )
    fleet.add_argument(
        "--root", required=True, help="volumes lie at ROOT/catalog/schema/name"
    )
    fleet.add_argument(
        "--concurrency", type=int, default=8, help="jobs that run at a time"
    )
    fleet.add_argument(
        "--save-history", metavar="FOLDER", help="gather all records in a new table"
    )

    run = commands.add_parser("run", help="run one job over a dataset")
    run.set_defaults(command=_run)
    run.add_argument(
        "job", choices=dataset_jobs(), metavar="JOB", help="see the jobs command"
    )
    run.add_argument(
        "--data-dir", required=True, help="the folder of the dataset's tables"
    )
    run.add_argument(
        "--output-dir", help="required by jobs that write copies, tables or state"
    )
    run.add_argument(
        "--save", metavar="FOLDER", help="write the result instead of showing it"
    )

    commands.add_parser("jobs", help="list the dataset jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _ingest(options: argparse.Namespace) -> None:
    given = {field.name: getattr(options, field.name) for field in fields(IngestJob)}
    job = IngestJob(
        **{name: value for name, value in given.items() if value is not None}
    )
    ingest = Ingest(_session(), job)
    if options.reset_checkpoint:
        ingest.reset_checkpoint()
    print(json.dumps(asdict(ingest.run(poll_seconds=options.poll_seconds))))


def _fleet(options: argparse.Namespace) -> None:
    fleet = Fleet.of_dataset(_session(), options.data_dir, options.root)
    fleet.run(options.concurrency)
    fleet.summary().orderBy("job_id").show(
        len(fleet.ingests) + len(fleet.rejections), False
    )
    if options.save_history:
        fleet.history().write.parquet(options.save_history)


def _run(options: argparse.Namespace) -> None:
    job = dataset_jobs()[options.job]
    chosen = {"output_dir": options.output_dir} if options.output_dir else {}
    writes = "output_dir" in inspect.signature(job).parameters
    if chosen and not writes:
        raise ValueError(f"{options.job} has only a result; keep that with --save")
    if writes and not chosen:
        raise ValueError(
            f"{options.job} writes copies, tables or state, so it needs --output-dir"
        )
    result = job(_session(), options.data_dir, **chosen)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in dataset_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _seconds(text: str) -> float:
    if not float(text) > 0:
        raise argparse.ArgumentTypeError("must be above 0")
    return float(text)


def _session() -> SparkSession:
    return SparkSession.builder.getOrCreate()
