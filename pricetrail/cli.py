"""Run the jobs and queries from a shell or a scheduler.

A job that could not do its work exits with status 1, so that the scheduler skips what follows.
"""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from pricetrail import schemas
from pricetrail.jobs.audit import compare_with_archive
from pricetrail.jobs.build import build_in_full, build_new_days
from pricetrail.jobs.daily import check_freshness, run_day
from pricetrail.jobs.extract import extract_day
from pricetrail.jobs.fetch import HttpGet, fetch_day
from pricetrail.jobs.load import apply_batches, backfill
from pricetrail.jobs.restate import restate_marts
from pricetrail.plans.history import replay_days
from pricetrail.plans.history_audit import fix_integrity_issues
from pricetrail.plans.quality import QUALITY_FAILURES, QUALITY_REPORT
from pricetrail.plans.staging import publish_views
from pricetrail.queries.catalog import QUERIES
from pricetrail.queries.inputs import open_inputs
from pricetrail.session import checkpoint, start_session
from pricetrail.sources.warehouse import Warehouse
from pricetrail.streaming.ingest import IncrementalIngest
from pricetrail.streaming.lookups import LookupPricing
from pricetrail.streaming.snapshots import ModelUpsert, PriceAlerts, ProviderSummary

# A command says whether it succeeded.
Command = Callable[[SparkSession, Namespace], bool]

STREAM_JOBS = {
    "history": IncrementalIngest,
    "alerts": PriceAlerts,
    "models": ModelUpsert,
    "providers": ProviderSummary,
    "lookups": LookupPricing,
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, function in QUERIES.items():
            print(f"{name:28}{_summary(function)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricetrail").setLevel(logging.INFO)
    return 0 if options.command(start_session(), options) else 1


def fetch(spark: SparkSession, options: Namespace) -> bool:
    """Ask the source for a day's catalogue and keep every answer for `extract` to check."""
    token = options.token_variable and os.environ[options.token_variable]
    send = HttpGet({"Authorization": f"Bearer {token}"} if token else {})
    shards = schemas.SHARDS.from_rows(spark, enumerate(options.addresses))
    return fetch_day(
        _create_warehouse(spark, options).responses, shards, options.day, send
    )


def extract(spark: SparkSession, options: Namespace) -> bool:
    """Check a day's fetched responses and archive the good ones."""
    warehouse = _create_warehouse(spark, options)
    return extract_day(
        warehouse.archive, _read_responses(warehouse, options), options.day
    )


def load(spark: SparkSession, options: Namespace) -> bool:
    """Load or reload archived days into the raw table."""
    warehouse = _create_warehouse(spark, options)
    length = ((options.through or options.day) - options.day).days + 1
    days = [options.day + timedelta(days=offset) for offset in range(length)]
    report = backfill(
        warehouse.archive, warehouse.raw, days, options.clock, options.multi_line
    )
    _show(report.orderBy("snapshot_date"), len(days))
    return bool(days) and report.where("status != 'loaded'").isEmpty()


def batches(spark: SparkSession, options: Namespace) -> bool:
    """Replace days of the raw table with late or corrected load batches."""
    pending = schemas.PENDING.read(spark, options.pending)
    report = apply_batches(_create_warehouse(spark, options), pending)
    _show(report.orderBy("batch_id"))
    return report.where("status != 'accepted'").isEmpty()


def freshness(spark: SparkSession, options: Namespace) -> bool:
    """Grade the age of the newest load: a warning after two days, a failure after four."""
    status = check_freshness(_create_warehouse(spark, options).raw, options.clock)
    print(status)
    return status != "error"


def build(spark: SparkSession, options: Namespace) -> bool:
    """Merge the history, build and test the marts, and publish them if they pass."""
    warehouse = _create_warehouse(spark, options)
    history = None
    if options.replay_from:
        replayed = [day for day in warehouse.raw.days() if day >= options.replay_from]
        history = replay_days(
            warehouse.published(schemas.HISTORY), warehouse.raw.read(replayed)
        )
    elif options.mend_history:
        history = fix_integrity_issues(warehouse.published(schemas.HISTORY))
    attempt = (build_in_full if options.full else build_new_days)(
        warehouse, history=history
    )
    _show(attempt.release.read(QUALITY_REPORT))
    if not attempt.is_published:
        _show(attempt.release.read(QUALITY_FAILURES).where("severity = 'error'"))
    return attempt.is_published


def restate(spark: SparkSession, options: Namespace) -> bool:
    """Carry late and corrected raw days into the history and the marts, and list what changes."""
    attempt, differences = restate_marts(_create_warehouse(spark, options))
    return _output_result(differences, options) and attempt.is_published


def audit(spark: SparkSession, options: Namespace) -> bool:
    """Compare the raw table with the archive, and fail if a day that both have differs."""
    warehouse = _create_warehouse(spark, options)
    days = checkpoint(compare_with_archive(warehouse.archive, warehouse.raw.read()))
    _output_result(days.orderBy("snapshot_date"), options)
    return days.where("status = 'out_of_sync'").isEmpty()


def run(spark: SparkSession, options: Namespace) -> bool:
    """The daily job: extract, load, freshness and build, stopping at the first failure."""
    warehouse = _create_warehouse(spark, options)
    status = run_day(
        warehouse, _read_responses(warehouse, options), options.day, options.clock
    )
    print(f"{options.day}: {status}")
    return status == "published"


def stream(spark: SparkSession, options: Namespace) -> bool:
    """Keep a table current from a folder in which files arrive, resuming where it last stopped."""
    if options.job is LookupPricing:
        job = LookupPricing(
            spark, options.path, open_inputs(spark, options.history).history
        )
    else:
        job = options.job(spark, options.path)
    job.start(
        options.landing, options.files_per_batch, options.every
    ).awaitTermination()
    return _output_result(job.result(), options)


def sql(spark: SparkSession, options: Namespace) -> bool:
    """Run Spark SQL over the raw table, the two views, and the published history and marts."""
    warehouse = _create_warehouse(spark, options)
    raw = warehouse.raw.read()
    raw.createOrReplaceTempView(schemas.RAW.name)
    publish_views(raw)
    for name, rows in warehouse.published_tables().items():
        rows.createOrReplaceTempView(name)
    return _output_result(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Namespace) -> bool:
    """Run a ready-made query over a warehouse or a folder of input tables."""
    return _output_result(QUERIES[options.name](spark, options.data), options)


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    adopted = options.starting_history
    history = schemas.HISTORY.read(spark, adopted) if adopted else None
    return Warehouse(spark, options.warehouse, history, options.database)


def _read_responses(warehouse: Warehouse, options: Namespace) -> DataFrame:
    if options.responses:
        return schemas.RESPONSES.read(warehouse.spark, options.responses)
    return warehouse.responses.read([options.day])


def _output_result(rows: DataFrame, options: Namespace) -> bool:
    if options.output:
        rows.write.parquet(options.output)
    else:
        _show(rows, options.rows)
    return True


def _show(rows: DataFrame, count: int = 100) -> None:
    rows.show(count, truncate=False)


def _summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    now = datetime.now(timezone.utc)
    stored, dated, timed, fetched, shown = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    stored.add_argument(
        "--warehouse", required=True, help="folder that holds all stored tables"
    )
    stored.add_argument(
        "--starting-history", help="Parquet history for a first build to continue"
    )
    stored.add_argument(
        "--database", help="catalog database in which builds name the marts"
    )
    dated.add_argument(
        "--day", type=date.fromisoformat, default=now.date(), help="default: today"
    )
    timed.add_argument(
        "--clock", type=_instant, default=now, help="in UTC; default: now"
    )
    fetched.add_argument(
        "--responses", help="Parquet responses to use instead of those of `fetch`"
    )
    shown.add_argument(
        "--output", help="new folder that gets the whole result as Parquet"
    )
    shown.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = ArgumentParser(
        prog="pricetrail", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        text = _summary(command)
        added = commands.add_parser(
            command.__name__, parents=shared, help=text, description=text
        )
        added.set_defaults(command=command)
        return added

    fetching = add(fetch, stored, dated)
    fetching.add_argument(
        "addresses", nargs="+", help="one per shard, in the same order every day"
    )
    fetching.add_argument(
        "--token-variable", help="environment variable with a bearer token"
    )
    add(run, stored, dated, timed, fetched)
    add(extract, stored, dated, fetched)
    loading = add(load, stored, dated, timed)
    loading.add_argument(
        "--through", type=date.fromisoformat, help="last day of a range"
    )
    loading.add_argument(
        "--multi-line", action="store_true", help="each file is one document"
    )
    add(batches, stored).add_argument(
        "pending", help="Parquet raw rows with a batch_id"
    )
    add(freshness, stored, timed)
    building = add(build, stored)
    building.add_argument(
        "--full", action="store_true", help="rebuild the marts from all raw days"
    )
    redo = building.add_mutually_exclusive_group()
    redo.add_argument(
        "--replay-from", type=date.fromisoformat, help="redo the history from a day"
    )
    redo.add_argument(
        "--mend-history", action="store_true", help="mend overlaps and other flaws"
    )
    add(restate, stored, shown)
    add(audit, stored, shown)
    add(sql, stored, shown).add_argument("statement")
    querying = add(query, shown)
    querying.add_argument("name", choices=QUERIES, metavar="NAME", help="see `list`")
    querying.add_argument(
        "--data", required=True, help="warehouse, or folder of input tables"
    )
    _add_stream_jobs(add(stream), shown)
    commands.add_parser("list", help="Describe the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _add_stream_jobs(parser: ArgumentParser, shown: ArgumentParser) -> None:
    jobs = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in STREAM_JOBS.items():
        added = jobs.add_parser(
            name, parents=[shown], help=_summary(job), description=job.__doc__
        )
        added.set_defaults(job=job)
        added.add_argument(
            "--landing", required=True, help=f"Parquet files of {job.source.name}"
        )
        added.add_argument(
            "--path", required=True, help="folder for its tables and checkpoint"
        )
        added.add_argument(
            "--every", help='keep running, with a batch every "5 minutes" or so'
        )
        added.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        if job is LookupPricing:
            added.add_argument(
                "--history", required=True, help="warehouse or folder to price by"
            )
