"""Command-line interface. See ``python -m fairtally <command> --help``."""

import argparse
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fairtally.config import WEEKLY, CampaignConfig, ConfigError, Mode, Period
from fairtally.jobs.audit import audit_run
from fairtally.jobs.backfill import leaderboard_backfill
from fairtally.jobs.conformance import filing_conformance
from fairtally.jobs.cooldown_state import cooldown_state_incremental
from fairtally.jobs.export import audit_csv_export
from fairtally.jobs.handouts import publish_sheets
from fairtally.jobs.ingest import DAILY, compact_days, day_totals, load_delivery
from fairtally.jobs.publication import publish_period
from fairtally.jobs.roster import load_roster, read_roster_sheet
from fairtally.jobs.score_history import update_score_history
from fairtally.jobs.scoring import scoring_run
from fairtally.jobs.snapshot import open_snapshot, warehouse_snapshot
from fairtally.reports import REPORTS, build_report, default_config
from fairtally.session import build_session
from fairtally.sources.bucketed import (
    BUCKET_KEYS,
    BUCKETED,
    BucketedTables,
    add_to_buckets,
    bucket_tables,
    compact_buckets,
)
from fairtally.sources.daily import DATED_TABLES, DailyTables
from fairtally.sources.schemas import SchemaError
from fairtally.sources.store import ConflictError, NotPublishedError, Store, open_store
from fairtally.sources.warehouse import (
    CatalogTables,
    ParquetFolder,
    Warehouse,
    read_stream,
)
from fairtally.streaming import LIVE_JOBS

_PREVIEW_ROWS = 30
_LAYOUT_COMPACTIONS = {DAILY: compact_days, BUCKETED: compact_buckets}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.snapshot:
        store_path, label = args.snapshot
        warehouse = open_snapshot(Store(spark, store_path), label)
    elif args.input:
        warehouse = ParquetFolder(spark, args.input)
    else:
        warehouse = CatalogTables(spark, args.catalog, dict(args.table or ()))
    if args.daily:
        warehouse = DailyTables.open(Store(spark, args.daily), warehouse)
    return (
        BucketedTables(Store(spark, args.bucketed), warehouse)
        if args.bucketed
        else warehouse
    )


def _config(
    args: argparse.Namespace, defaults: CampaignConfig = WEEKLY
) -> CampaignConfig:
    config = (
        defaults.with_toml(args.config.read_text(encoding="utf-8"))
        if args.config
        else defaults
    )
    if args.week:
        config = replace(config, period=Period.week_of(args.week), mode=Mode.WEEKLY)
    elif args.month:
        config = replace(config, period=Period.month_of(args.month), mode=Mode.MONTHLY)
    elif args.period:
        config = replace(config, period=Period(*args.period))
    return config.in_mode(args.mode or config.mode)


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a period's nine audit reports."""
    config = _config(args)
    records = audit_run(spark, _warehouse(spark, args), config, args.output)
    if args.sheets:
        publish_sheets(spark, args.output, "audit", str(config.period.end))
    return records.groupBy("report").count().orderBy("report")


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a period's daily scores, leaderboards and details."""
    config = _config(args)
    roster = read_roster_sheet(spark, args.roster) if args.roster else None
    totals = scoring_run(spark, _warehouse(spark, args), config, args.output, roster)
    if args.sheets:
        publish_sheets(spark, args.output, config.mode.value, str(config.period.end))
    return (
        totals.groupBy("report")
        .sum("n_rows", "points")
        .toDF("report", "n_rows", "points")
        .orderBy("report")
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit and score a period, then register its reports as tables in a catalog database."""
    totals = publish_period(
        spark, _warehouse(spark, args), _config(args), args.output, args.database
    )
    return (
        totals.groupBy("report")
        .sum("n_rows", "points")
        .toDF("report", "n_rows", "points")
        .orderBy("report")
    )


def _read_delivery(
    spark: SparkSession, args: argparse.Namespace, tables: Iterable[str]
) -> dict[str, DataFrame]:
    return {
        table: spark.read.parquet(*paths)
        for table in tables
        if (paths := getattr(args, table))
    }


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a delivery of tasks, filings or both into the date-partitioned tables."""
    totals = day_totals(
        load_delivery(spark, _read_delivery(spark, args, DATED_TABLES), args.output)
    )
    return totals.groupBy("table_name").sum("n_rows").toDF("table_name", "n_rows")


def _bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write tasks, applicants and answers as bucketed tables to avoid the largest shuffles in later runs."""
    bucket_tables(spark, _warehouse(spark, args), args.output, args.buckets)


def _add_to_buckets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a delivery of new tasks, applicants or answers to the bucketed tables."""
    add_to_buckets(
        spark, _read_delivery(spark, args, BUCKET_KEYS), args.output, args.name
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish any single report or analysis."""
    config = _config(args, default_config(args.name) or WEEKLY)
    report = build_report(args.name, spark, _warehouse(spark, args), config)
    with open_store(spark, args.output, "reports").transaction() as transaction:
        return transaction.put(args.name, report, transaction.label_for(config.period))


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export a period's filing audit as CSV files, partitioned by bank and validity."""
    return (
        audit_csv_export(spark, _warehouse(spark, args), _config(args), args.output)
        .groupBy("is_valid")
        .count()
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy all input tables into a snapshot labelled with the period's last day."""
    totals = warehouse_snapshot(
        spark, _warehouse(spark, args), _config(args), args.output
    )
    return totals.select("table_name", "n_rows").distinct().orderBy("table_name")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill weekly leaderboards that are missing or whose input has changed."""
    rankings = leaderboard_backfill(
        spark, _warehouse(spark, args), _config(args), args.output, args.republish
    )
    return (
        rankings.groupBy("period_end")
        .sum("points")
        .toDF("period_end", "points")
        .orderBy("period_end")
    )


def _update_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the current daily scores for the whole campaign into the stored score history."""
    return (
        update_score_history(spark, _warehouse(spark, args), _config(args), args.output)
        .groupBy("change")
        .count()
    )


def _cooldown_state(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge new, late-arriving and corrected tasks into the stored phone cooldown state."""
    state = cooldown_state_incremental(
        spark, _warehouse(spark, args), _config(args), args.output, args.through
    )
    return state.groupBy().sum("n_seen", "n_kept").toDF("n_seen", "n_kept")


def _conform(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a typed copy of the filings and quarantine those that cannot be credited."""
    return (
        filing_conformance(spark, _warehouse(spark, args), args.output)
        .groupBy("reject_reason")
        .count()
    )


def _load_roster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the roster sheet into a stored table."""
    return load_roster(spark, args.sheet, args.output).groupBy().count()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a streaming job on the files that arrive in <inbox>/<table>."""
    tables = LIVE_JOBS[args.name].follows
    streams = {
        table: read_stream(spark, table, f"{args.inbox}/{table}", args.files_per_batch)
        for table in tables
    }
    job = LIVE_JOBS[args.name](
        _warehouse(spark, args).replacing(**streams), _config(args)
    )
    output_path = f"{args.output}/{args.name}"
    if args.every is None:
        return job.catch_up(output_path, args.partitions)
    job.start(
        output_path, args.partitions, processingTime=args.every
    ).awaitTermination()
    return None


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a layout's recent deliveries or a stream's micro-batches into one part. Safe while the stream runs."""
    if args.name in _LAYOUT_COMPACTIONS:
        _LAYOUT_COMPACTIONS[args.name](spark, args.output)
    else:
        LIVE_JOBS[args.name].table.compact(open_store(spark, args.output, args.name))


def _published(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that hold a store's current tables."""
    store = Store(spark, args.store)
    if args.obsolete:
        for folder in store.obsolete_folders():
            print(folder)
        return
    for table in store.tables():
        for label in store.labels(table):
            print(table, label, store.locate(table, label) or "(empty)", sep="\t")


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    input_parser, config_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    source = input_parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--input", metavar="FOLDER", help="a folder with one <table>.parquet per table"
    )
    source.add_argument(
        "--catalog",
        metavar="PREFIX",
        help="catalog tables whose names start with PREFIX",
    )
    source.add_argument(
        "--snapshot",
        nargs=2,
        metavar=("STORE", "LABEL"),
        help="a snapshot taken earlier",
    )
    input_parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        metavar=("TABLE", "NAME"),
        help="a table's own name in the catalog",
    )
    input_parser.add_argument(
        "--daily",
        metavar="STORE",
        help="take tasks and filings from what ingest has stored",
    )
    input_parser.add_argument(
        "--bucketed",
        metavar="STORE",
        help="take the largest tables from what bucket has stored",
    )
    period = config_parser.add_mutually_exclusive_group()
    period.add_argument(
        "--week",
        type=date.fromisoformat,
        metavar="DAY",
        help="the week of DAY, in weekly mode",
    )
    period.add_argument(
        "--month",
        type=_parse_month,
        metavar="YYYY-MM",
        help="a calendar month, in monthly mode",
    )
    period.add_argument(
        "--period",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="any days",
    )
    config_parser.add_argument(
        "--mode",
        choices=[mode.value for mode in Mode],
        help="monthly adds the QR code milestones",
    )
    config_parser.add_argument(
        "--config",
        type=Path,
        metavar="TOML",
        help="settings that differ from the defaults",
    )
    output_parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where to publish"
    )
    return input_parser, config_parser, output_parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fairtally", description="Audit and score a sales-incentive campaign."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    input_parser, config_parser, output_parser = _build_parent_parsers()

    def add_command(
        name: str,
        run: Command,
        parents: Sequence = (input_parser, config_parser, output_parser),
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        command.set_defaults(run=run)
        return command

    audit = add_command("audit", _audit)
    score = add_command("score", _score)
    for command in (audit, score):
        command.add_argument(
            "--sheets",
            action="store_true",
            help="also publish CSV sheets with Chinese headings",
        )
    score.add_argument(
        "--roster", metavar="SHEET", help="a CSV roster to use in place of the input's"
    )
    add_command("publish", _publish).add_argument(
        "--database", required=True, help="the database that gets the tables"
    )
    ingest = add_command("ingest", _ingest, [output_parser])
    append = add_command("add-to-buckets", _add_to_buckets, [output_parser])
    append.add_argument(
        "name", help="the delivery's name; giving it again replaces that delivery"
    )
    for command, tables in ((ingest, DATED_TABLES), (append, BUCKET_KEYS)):
        for option in (f"--{table.replace('_', '-')}" for table in tables):
            command.add_argument(
                option, nargs="+", metavar="PATH", help="Parquet files or folders"
            )
    add_command("bucket", _bucket, [input_parser, output_parser]).add_argument(
        "--buckets",
        type=int,
        required=True,
        metavar="N",
        help="also the number of tasks that will read a table",
    )
    add_command("report", _report).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    add_command("export", _export)
    add_command("snapshot", _snapshot)
    add_command("backfill", _backfill).add_argument(
        "--republish",
        type=date.fromisoformat,
        nargs="+",
        default=(),
        metavar="SUNDAY",
        help="weeks to publish anew",
    )
    add_command("update-history", _update_history)
    add_command("cooldown-state", _cooldown_state).add_argument(
        "--through",
        type=_parse_month,
        metavar="YYYY-MM",
        help="load no month after this one",
    )
    add_command("conform", _conform, [input_parser, output_parser])
    add_command("load-roster", _load_roster, [output_parser]).add_argument(
        "sheet", help="a CSV file, or a folder of them"
    )

    stream = add_command("stream", _stream)
    stream.add_argument(
        "name", choices=LIVE_JOBS, metavar="NAME", help="one of: %(choices)s"
    )
    stream.add_argument(
        "--inbox",
        required=True,
        metavar="FOLDER",
        help="holds one folder per followed table",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="take at most N new files at a time",
    )
    stream.add_argument(
        "--partitions",
        type=int,
        metavar="N",
        help="how finely the first start cuts the state",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; else catch up and stop",
    )

    add_command("compact", _compact, [output_parser]).add_argument(
        "name",
        choices=[*_LAYOUT_COMPACTIONS, *LIVE_JOBS],
        metavar="NAME",
        help="one of: %(choices)s",
    )

    published = add_command("published", _published, [])
    published.add_argument("store", help="a store's folder, such as <output>/weekly")
    published.add_argument(
        "--obsolete", action="store_true", help="list the replaced folders instead"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        summary = args.run(build_session(), args)
    except (ConfigError, ConflictError, NotPublishedError, SchemaError) as error:
        raise SystemExit(f"fairtally: {error}") from error
    if summary is not None:
        summary.show(_PREVIEW_ROWS, truncate=40)
