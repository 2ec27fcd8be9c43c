"""Web-traffic reports, and the jobs that load and maintain their warehouse."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.sql_functions import register_sql_functions
from pagetide.functions.times import DateRange
from pagetide.jobs import (
    campaigns,
    exported_reports,
    landing,
    load,
    maintenance,
    retention,
    title_history,
)
from pagetide.jobs.reach import ExactReachStore
from pagetide.jobs.retried_hits import MergedHitStore
from pagetide.plans import named_queries
from pagetide.session import build_session
from pagetide.settings import SETTINGS_KEY
from pagetide.sources import csv_files, schemas, scratch
from pagetide.sources.catalog import BUCKETS, SqlTables
from pagetide.sources.database import URL_VARIABLE, Connection, DatabaseWarehouse
from pagetide.sources.dataset import Dataset, Inputs
from pagetide.sources.warehouse import ParquetWarehouse, Warehouse, read_facts
from pagetide.streaming import (
    behaviour,
    corrected_hits,
    retried_hits,
    thresholds,
    totals,
)
from pagetide.streaming.job import read_hit_stream

DATABASE_WAREHOUSE = "database"

# Maps each streaming job name to its class and the input tables it needs in addition to the hit stream.
STREAMING_JOBS = {
    "corrected-hits": (corrected_hits.CorrectedHits, []),
    "retried-hits": (retried_hits.RetriedHits, []),
    "page-metrics": (totals.PageMetrics, []),
    "channel-traffic": (totals.ChannelTraffic, []),
    "trending-pages": (totals.TrendingPages, []),
    "media-alerts": (thresholds.MediaAlerts, ["referral_sites"]),
    "page-discovery": (thresholds.PageDiscovery, ["dim_pages"]),
    "view-to-goal": (behaviour.ViewToGoal, []),
    "user-visits": (behaviour.UserVisits, []),
}

OPTIONS = {
    "--data": {"required": True, "help": "folder of input tables"},
    "--warehouse": {
        "required": True,
        "help": f"folder of the warehouse, or '{DATABASE_WAREHOUSE}' for that in ${URL_VARIABLE}",
    },
    "--landed": {
        "help": "read hits from this store, made by 'land' or 'merge-retries', which holds each once"
    },
    "--outlet-sheet": {"help": "read the media outlets from this CSV file"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day that the job runs for (default: today, UTC)",
    },
    "--start": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day to load",
    },
    "--end": {"type": date.fromisoformat, "required": True, "help": "last day to load"},
    "--export": {"help": "also export the loaded facts to this folder"},
    "--output": {"required": True, "help": "folder to write to"},
    "--inbox": {
        "required": True,
        "help": "folder in which Parquet files of hits arrive",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: catch up and stop)"
    },
    "--save": {
        "help": "write the result to this new Parquet folder (default: show its first rows)"
    },
    "--store": {"required": True, "help": "folder that an earlier command wrote"},
    "--before": {
        "type": date.fromisoformat,
        "help": "only the days before this one (default: all hits)",
    },
    "--retention-days": {
        "type": int,
        "default": retention.RETENTION_DAYS,
        "help": "how long ids are kept",
    },
    "--range": {
        "type": date.fromisoformat,
        "nargs": 2,
        "action": "append",
        "required": True,
        "help": "two days",
    },
    "--buckets": {
        "type": int,
        "default": BUCKETS,
        "help": "number of buckets in tables that are new",
    },
    "--tables": {
        "help": "also name the tables that 'publish' wrote to this folder, as pagetide.<table>"
    },
    "statement": {"help": "Spark SQL"},
    "job": {"choices": STREAMING_JOBS},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "a name that 'list' shows",
    },
}


def _open_hit_store(
    spark: SparkSession, folder: str
) -> MergedHitStore | landing.HitStore:
    merged_store = MergedHitStore(spark, folder)
    return merged_store if merged_store.exists() else landing.HitStore(spark, folder)


def _read_inputs(spark: SparkSession, args: Namespace) -> Inputs:
    data = Dataset(spark, args.data)
    hits = (
        _open_hit_store(spark, args.landed).read().select(*schemas.HITS.names)
        if args.landed
        else data.hits
    )
    outlets = (
        csv_files.read_outlet_sheet(spark, args.outlet_sheet)
        if args.outlet_sheet
        else data.outlets
    )
    return Inputs(hits, data.snapshots, outlets, data.site)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.warehouse != DATABASE_WAREHOUSE:
        return ParquetWarehouse(spark, args.warehouse)
    connection = Connection.from_environment()
    if connection is None:
        raise SystemExit(f"Set {URL_VARIABLE} to the database's JDBC URL.")
    return DatabaseWarehouse(spark, connection).create_tables()


def _open_parquet_warehouse(spark: SparkSession, args: Namespace) -> ParquetWarehouse:
    if args.warehouse == DATABASE_WAREHOUSE:
        raise SystemExit(
            "This command rewrites stored rows, and a database is only ever appended to."
        )
    return ParquetWarehouse(spark, args.warehouse)


def _get_run_date(args: Namespace) -> date:
    return args.run_date or datetime.now(UTC).date()


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=60)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the warehouse through yesterday."""
    load.incremental_load(
        _read_inputs(spark, args),
        _open_warehouse(spark, args),
        _get_run_date(args),
        args.export,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range, as the initial load or to fill a gap."""
    load.backfill(
        _read_inputs(spark, args), _open_warehouse(spark, args), args.start, args.end
    )


def _fill_gaps(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing dates from archived hits."""
    load.fill_gaps(Dataset(spark, args.data).archive, _open_warehouse(spark, args))


def _update_title_history(spark: SparkSession, args: Namespace) -> None:
    """Merge complete days of hits into each URL's title history."""
    data = Dataset(spark, args.data)
    title_history.TitleHistory(spark, args.output, data.site).merge(data.hits)


def _write_campaign_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the traffic reports for the pages of each campaign."""
    campaign_pages = Dataset(spark, args.data).table("campaign_pages")
    campaigns.write_campaign_reports(
        _read_inputs(spark, args), campaign_pages, args.output
    )


def _ingest_hits(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw hits into a deduplicated, date-partitioned store."""
    landing.HitStore(spark, args.output).land(Dataset(spark, args.data).hits)


def _merge_retries(spark: SparkSession, args: Namespace) -> None:
    """Merge hits and their retries into a store with one row per hit."""
    MergedHitStore(spark, args.output).merge(Dataset(spark, args.data).deliveries)


def _compact_retries(spark: SparkSession, args: Namespace) -> None:
    """Compact a merged hit store's pending updates into their date partitions to speed up reads."""
    MergedHitStore(spark, args.store).settle(args.before)


def _expire_users(spark: SparkSession, args: Namespace) -> None:
    """Erase the ids of inactive users from a store created by 'land' or 'merge-retries'."""
    retention.expire_inactive_users(
        _open_hit_store(spark, args.store), _get_run_date(args), args.retention_days
    )


def _summarise_users(spark: SparkSession, args: Namespace) -> None:
    """Aggregate hits into a store of daily users per URL."""
    ExactReachStore(spark, args.output).add(Dataset(spark, args.data).hits)


def _count_reach(spark: SparkSession, args: Namespace) -> None:
    """Count distinct users per campaign and date range from a store created by 'summarise-users'."""
    campaign_pages = Dataset(spark, args.data).table("campaign_pages")
    date_ranges = [DateRange(*bounds) for bounds in args.range]
    _save_or_show(
        ExactReachStore(spark, args.store).reach(campaign_pages, date_ranges), args
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Sync the warehouse to bucketed SQL tables."""
    warehouse = _open_warehouse(spark, args)
    tables = {"dim_pages": warehouse.pages(), **read_facts(warehouse)}
    SqlTables(spark, args.output, buckets=args.buckets).update(tables)


def _import_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from an existing page dimension and its four fact tables."""
    data = Dataset(spark, args.data)
    _open_parquet_warehouse(spark, args).import_tables(
        {name: data.table(name) for name in schemas.STAR_SCHEMA}
    )


def _load_exports(spark: SparkSession, args: Namespace) -> None:
    """Import exported reports into a store, and load them into traffic_all."""
    data = Dataset(spark, args.data)
    store = exported_reports.ExportStore(spark, args.output)
    store.import_all(data)
    exported_reports.load_exported_reports(
        store, _open_warehouse(spark, args), data.site
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the last complete load as CSV."""
    maintenance.export_last_load(read_facts(_open_warehouse(spark, args)), args.output)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Remove fact rows left behind by retried or interrupted loads."""
    maintenance.repair_facts(_open_parquet_warehouse(spark, args))


def _merge_pages(spark: SparkSession, args: Namespace) -> None:
    """Merge duplicate pages stored under multiple ids."""
    maintenance.merge_duplicate_pages(_open_parquet_warehouse(spark, args))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Update stored content types and media outlets from the current HTML and outlet list."""
    data = Dataset(spark, args.data)
    warehouse = _open_parquet_warehouse(spark, args)
    maintenance.refresh_pages(warehouse, data.snapshots, data.site)
    maintenance.reclassify_media(warehouse, data.outlets)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the hits that arrive in a directory."""
    data, (job_class, lookup_tables) = (
        Dataset(spark, args.data),
        STREAMING_JOBS[args.job],
    )
    job = job_class(spark, args.output, data.site, *map(data.table, lookup_tables))
    hits = read_hit_stream(spark, args.inbox, columns=job.INPUT)
    if args.every:
        job.start(hits, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(hits)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    _save_or_show(named_queries()[args.name](spark, args.data), args)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the input tables, with the site's rules registered as SQL functions."""
    data = Dataset(spark, args.data)
    data.create_views()
    register_sql_functions(spark, data.site)
    if args.tables:
        SqlTables(spark, args.tables).register()
    _save_or_show(spark.sql(args.statement), args)


_HIT_INPUT_OPTIONS = ["--data", "--landed", "--outlet-sheet"]
COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], list[str]]] = {
    "load": (_load, [*_HIT_INPUT_OPTIONS, "--warehouse", "--run-date", "--export"]),
    "backfill": (_backfill, [*_HIT_INPUT_OPTIONS, "--warehouse", "--start", "--end"]),
    "fill-gaps": (_fill_gaps, ["--data", "--warehouse"]),
    "titles": (_update_title_history, ["--data", "--output"]),
    "campaigns": (_write_campaign_reports, [*_HIT_INPUT_OPTIONS, "--output"]),
    "land": (_ingest_hits, ["--data", "--output"]),
    "merge-retries": (_merge_retries, ["--data", "--output"]),
    "settle-retries": (_compact_retries, ["--store", "--before"]),
    "expire-users": (_expire_users, ["--store", "--run-date", "--retention-days"]),
    "summarise-users": (_summarise_users, ["--data", "--output"]),
    "reach": (_count_reach, ["--data", "--store", "--range", "--save"]),
    "publish": (_publish, ["--warehouse", "--output", "--buckets"]),
    "adopt": (_import_warehouse, ["--data", "--warehouse"]),
    "load-exports": (_load_exports, ["--data", "--warehouse", "--output"]),
    "export": (_export, ["--warehouse", "--output"]),
    "repair": (_repair, ["--warehouse"]),
    "merge-pages": (_merge_pages, ["--warehouse"]),
    "refresh": (_refresh, ["--data", "--warehouse"]),
    "stream": (_run_stream, ["job", "--data", "--inbox", "--output", "--every"]),
    "query": (_run_query, ["name", "--data", "--save"]),
    "sql": (_run_sql, ["statement", "--data", "--tables", "--save"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pagetide", description=__doc__)
    parser.add_argument("--settings", help="TOML file that describes the sites")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(
        options={SETTINGS_KEY: args.settings} if args.settings else None
    )
    handler, _ = COMMANDS[args.command]
    try:
        handler(spark, args)
    except (load.MissingStartError, load.SkippedDaysError) as error:
        raise SystemExit(str(error)) from error
    finally:
        scratch.cleanup(spark)
