"""Command-line interface: ``python -m openslip <command>``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from openslip import plans
from openslip.analytics.engagement import generate_engagement_report
from openslip.errors import OpenslipError
from openslip.loading.archive_load import get_configured_store, load_from_location
from openslip.loading.archive_updates import merge_archives, retract_archives
from openslip.loading.delivery import REJECTED_ARCHIVES_TABLE, validate_archives
from openslip.loading.file_load import load_csv_files
from openslip.session import start_session
from openslip.settings import get_required_setting
from openslip.sinks.namespace import Namespace
from openslip.sinks.store import read_event_tables
from openslip.sinks.upkeep import find_unused_folders
from openslip.sources.archives import read_archives
from openslip.sources.files import assign_file_ids, read_files
from openslip.streaming import ingest
from openslip.streaming.inbox import Inbox

Job = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 after printing an ``OpenslipError``."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(_describe_jobs(options.job))
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("openslip").setLevel(logging.INFO)
    try:
        # Use the Hive metastore so that tables persist after the process exits.
        options.run(
            spark
            or start_session(settings={"spark.sql.catalogImplementation": "hive"}),
            options,
        )
    except OpenslipError as error:
        print(f"openslip: {error}", file=sys.stderr)
        return 1
    return 0


def available_jobs() -> dict[str, Job]:
    """Return the public functions in ``openslip.plans``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    jobs = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
    return dict(sorted(jobs.items()))


def _describe_jobs(job_name: str | None) -> str:
    docs = {name: inspect.getdoc(job) for name, job in available_jobs().items()}
    return (
        docs[job_name]
        if job_name
        else "\n".join(f"{name}: {doc.splitlines()[0]}" for name, doc in docs.items())
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    store = load_from_location(
        spark,
        options.location,
        get_configured_store(spark, options.namespace),
        options.load_id,
    )
    for name, df in {
        **read_event_tables(store),
        REJECTED_ARCHIVES_TABLE: store.table(REJECTED_ARCHIVES_TABLE),
    }.items():
        print(f"{name}: {df.count()} rows")


def _load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    files = read_files(
        spark, options.location or get_required_setting(spark, "location")
    )
    outcomes = load_csv_files(files, get_configured_store(spark, options.namespace))
    outcomes.groupBy("dataset", "outcome").count().orderBy("dataset", "outcome").show()


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    archives = read_archives(
        spark, options.location or get_required_setting(spark, "location")
    )
    validation_results = validate_archives(
        archives, get_configured_store(spark, options.namespace)
    )
    validation_results.groupBy("status").count().orderBy("status").show()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    report = generate_engagement_report(get_configured_store(spark, options.namespace))
    is_ranking = report.question.startswith("opens_by")
    report.where(~is_ranking).orderBy("question", "item").show(truncate=False)
    for question in ("opens_by_brand", "opens_by_domain"):
        report.where(report.question == question).orderBy(report.value.desc()).show(
            options.rows, truncate=False
        )


def _namespace(spark: SparkSession, options: argparse.Namespace) -> Namespace:
    return Namespace(
        spark, options.namespace or get_required_setting(spark, "namespace")
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    archives = read_archives(
        spark, options.location or get_required_setting(spark, "location")
    )
    merge_archives(archives, _namespace(spark, options))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    namespace = _namespace(spark, options)
    inbox = Inbox(
        spark,
        options.location or get_required_setting(spark, "location"),
        f"{namespace.location}/inbox",
    )
    inbox.feed(
        ingest.load_archives(
            assign_file_ids(inbox.stream(), "archive_id"), namespace, options.every
        )
    )


def _retract(spark: SparkSession, options: argparse.Namespace) -> None:
    archive_ids = spark.createDataFrame(
        [(archive_id,) for archive_id in options.archive_id], "archive_id long"
    )
    retract_archives(archive_ids, _namespace(spark, options))


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in find_unused_folders(_namespace(spark, options)):
        print(folder)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    result = available_jobs()[options.job](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--location", help="path or URI of the deliveries (default: $OPENSLIP_LOCATION)"
    )
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--namespace",
        help="catalog namespace or database schema (default: $OPENSLIP_NAMESPACE)",
    )
    display = argparse.ArgumentParser(add_help=False)
    display.add_argument("--rows", type=int, default=20, help="how many rows to print")

    parser = argparse.ArgumentParser(
        prog="openslip",
        description="Load and analyse e-mailed receipts and their opens.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, parents: list, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command(
        "load",
        _load,
        [source, target],
        "replace the event tables with the contents of archives",
    )
    load.add_argument(
        "--load-id", help="a name under which an interrupted load can be started again"
    )
    add_command(
        "load-files",
        _load_files,
        [source, target],
        "replace the event tables with the contents of CSV files",
    )
    add_command(
        "validate", _validate, [source, target], "judge archives without loading them"
    )
    add_command(
        "report",
        _report,
        [target, display],
        "answer the six engagement questions and store the answers",
    )
    add_command(
        "merge",
        _merge,
        [source, target],
        "merge the archives that the event tables do not have yet",
    )
    retract = add_command(
        "retract", _retract, [target], "take archives back out of the event tables"
    )
    retract.add_argument("archive_id", type=int, nargs="+")
    watch = add_command(
        "watch",
        _watch,
        [source, target],
        "merge archives into the event tables as they land",
    )
    watch.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )
    add_command(
        "unused",
        _unused,
        [target],
        "list the folders of replaced table contents, which may be deleted",
    )
    jobs = add_command(
        "jobs", None, [], "list the jobs that 'run' knows, or explain one"
    )
    jobs.add_argument("job", nargs="?", choices=available_jobs(), metavar="job")
    run = add_command(
        "run", _run, [display], "run one job over a folder of Parquet tables"
    )
    run.add_argument("job", choices=available_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    return parser
