"""Load, validate, report on and publish airline operations data."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerotally.catalogue import discover_queries
from aerotally.maintenance import monthly_counts, raw_flights
from aerotally.maintenance.records import merge_revisions
from aerotally.operators.unions import stack
from aerotally.plans.loading import CsvDelivery, conform_tables, load_raw_tables
from aerotally.plans.publishing import RAW_TABLES, publish_all, run_flight_reporting
from aerotally.plans.receipts import column_receipts, run_receipt
from aerotally.plans.resuming import ResumableTarget
from aerotally.quality import inbox
from aerotally.reports.standard import REPORT_YEAR
from aerotally.schema import FLIGHTS, REVISIONS
from aerotally.session import build_session
from aerotally.sources import targets
from aerotally.sources.lines import read_lines
from aerotally.sources.partitioned import PartitionedTable
from aerotally.sources.tables import (
    read_airlines,
    read_airports,
    read_flight_tables,
    read_table,
)
from aerotally.sources.views import sql_over_views
from aerotally.streaming import duties, records, reports
from aerotally.streaming.feeds import (
    StreamRunner,
    read_file_path_stream,
    read_parquet_stream,
)
from aerotally.workspace import materialize, scratch_path

REPORT_STREAMS = ("monthly-flight-counts", "on-time-percentage", "airport-reasons")
TABLE_STREAMS = (
    "csv-ingest",
    "drop-resent",
    "revisions",
    "hourly-board",
    "aircraft-duties",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "job", None) in REPORT_STREAMS and not args.data:
        parser.error(
            f"{args.job} needs --data, the folder with the carrier and airport lists"
        )
    if getattr(args, "flights", None) and not args.lookups:
        parser.error(
            "--flights needs --lookups, the folder of airlines.csv and airports.csv"
        )
    if args.handler is _list_queries:
        _list_queries()
    else:
        args.handler(build_session(dict(args.conf)), args)


def _list_queries() -> None:
    """List the queries that can be run by name."""
    for name, query in discover_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _run_reports(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV delivery, show the seven standard reports and publish six of them."""
    target = _build_target(args)
    for name, report in run_flight_reporting(
        spark, _build_csv_delivery(args), target, args.year
    ).items():
        print(name)
        _show(report, args)
    run_receipt(spark, target).show(truncate=False)


def _load_raw_tables(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV delivery into the three raw tables."""
    target = _build_target(args)
    load_raw_tables(spark, _build_csv_delivery(args), target)
    _show(
        stack(column_receipts(target.read(spark, name), name) for name in RAW_TABLES),
        args,
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the raw tables and the six reports from a data directory or a CSV delivery."""
    target = _build_target(args)
    tables = read_flight_tables(spark, _resolve_data_dir(spark, args), all_columns=True)
    publish_all(tables, target, args.year)
    run_receipt(spark, target).show(truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory or a CSV delivery."""
    query = discover_queries()[args.name]
    parameters = inspect.signature(query).parameters
    query_kwargs = {}
    for name, raw_value in args.set:
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{args.name} has no parameter {name}")
        param_type = parameters[name].annotation
        query_kwargs[name] = (
            param_type(raw_value) if param_type in (int, float) else raw_value
        )
    _output_result(query(spark, _resolve_data_dir(spark, args), **query_kwargs), args)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against the flights, airlines and airports views, with all columns available."""
    if args.data:
        tables = read_flight_tables(spark, args.data, all_columns=True)
    else:
        tables = conform_tables(_build_csv_delivery(args).read(spark))
    _output_result(sql_over_views(tables, args.text), args)


def _validate_inbox(spark: SparkSession, args: Namespace) -> None:
    """Load unvalidated flight CSV files, quarantine invalid lines and report header drift."""
    lines = materialize(read_lines(spark, args.files))
    _show(inbox.detect_header_drift(lines).where("NOT usual_layout"), args)
    _show(inbox.load_inbox(lines, _build_target(args)).groupBy("status").count(), args)


def _write_monthly_partitions(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the whole table with a data directory's flights, partitioned by year and month."""
    table = raw_flights.store_flights(
        read_table(spark, args.data, "flights"), args.table
    )
    _show_monthly_summary(table, args)


def _merge_revisions(spark: SparkSession, args: Namespace) -> None:
    """Merge a data directory's revisions into a flights table partitioned by month."""
    table = PartitionedTable(spark, args.table, FLIGHTS)
    merge_revisions(table, read_table(spark, args.data, "flight_revisions"))


def _overwrite_monthly_partitions(spark: SparkSession, args: Namespace) -> None:
    """Overwrite selected monthly partitions of a flights table from a data directory."""
    table = PartitionedTable(spark, args.table, FLIGHTS)
    raw_flights.reload_months(
        table, read_table(spark, args.data, "flights"), args.months
    )
    _show_monthly_summary(table, args)


def _add_delivery(spark: SparkSession, args: Namespace) -> None:
    """Idempotently add a data directory's flights to the stored monthly flight counts."""
    table = monthly_counts.monthly_counts_table(spark, args.table)
    if monthly_counts.add_delivery(
        table, read_flight_tables(spark, args.data), args.id
    ):
        _show(
            monthly_counts.get_delivery_changes(table, args.id)
            .groupBy("row_change")
            .count(),
            args,
        )
    else:
        print(f"Delivery {args.id} was already applied")


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    start_stream = (
        _start_report_stream if args.job in REPORT_STREAMS else _start_table_stream
    )
    run = StreamRunner(args.checkpoint, args.every, args.state_partitions)
    start_stream(spark, args, run).awaitTermination()


def _start_report_stream(
    spark: SparkSession, args: Namespace, run: StreamRunner
) -> StreamingQuery:
    flights = read_parquet_stream(spark, args.inbox)
    target = targets.FolderTarget(args.output)
    airlines = read_airlines(spark, args.data)
    airports = read_airports(spark, args.data)
    if args.job == "monthly-flight-counts":
        return reports.maintain_monthly_flight_counts(
            flights, airlines, airports, target, run
        )
    if args.job == "on-time-percentage":
        return reports.maintain_on_time_percentage(
            flights, airlines, target, run, args.year
        )
    return reports.maintain_airport_reasons(flights, airports, target, run)


def _start_table_stream(
    spark: SparkSession, args: Namespace, run: StreamRunner
) -> StreamingQuery:
    path = args.output
    if args.job == "csv-ingest":
        return records.ingest_csv_files(
            read_file_path_stream(spark, args.inbox), path, run
        )
    if args.job == "revisions":
        revisions = read_parquet_stream(spark, args.inbox, REVISIONS)
        return records.upsert_latest_revisions(
            revisions, records.revised_flights_table(spark, path), run
        )
    flights = read_parquet_stream(spark, args.inbox)
    if args.job == "drop-resent":
        return records.deduplicate_flight_stream(
            flights, PartitionedTable(spark, path, FLIGHTS), run
        )
    if args.job == "hourly-board":
        return reports.maintain_hourly_board(
            flights, reports.hourly_board_table(spark, path), run
        )
    return duties.maintain_aircraft_duties(
        flights, duties.duties_table(spark, path), run
    )


def _build_csv_delivery(args: Namespace) -> CsvDelivery:
    return CsvDelivery(args.flights, args.lookups, infer_types=not args.fixed_layout)


def _resolve_data_dir(spark: SparkSession, args: Namespace) -> str:
    """Return ``--data`` if set; otherwise stage the CSV delivery and return its scratch path."""
    if args.data:
        return args.data
    staging_dir = scratch_path(spark, "delivery")
    load_raw_tables(spark, _build_csv_delivery(args), targets.FolderTarget(staging_dir))
    return staging_dir


def _build_target(args: Namespace) -> targets.Target:
    database = args.database.strip()
    schema = args.schema.strip()
    options = dict(args.option)
    if args.folder:
        target = targets.FolderTarget(args.folder)
    elif args.csv_folder:
        target = targets.CsvTarget(args.csv_folder)
    elif args.jdbc_url:
        target = targets.JdbcTarget(args.jdbc_url, database, schema, options)
    elif args.connector:
        target = targets.ConnectorTarget(
            args.connector,
            options,
            dict(args.secret),
            nested_types=args.nested_types,
            at_once=args.writes_at_once,
        )
    else:
        target = targets.CatalogTarget(schema or "default", database or "spark_catalog")
    return ResumableTarget(target, *args.resumable) if args.resumable else target


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df, args)


def _show_monthly_summary(table: PartitionedTable, args: Namespace) -> None:
    _show(
        raw_flights.monthly_control_totals(table).orderBy(
            "year", "month", ascending=False
        ),
        args,
    )


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="aerotally", description=__doc__)
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show of each result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arg_builders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_args in arg_builders:
            add_args(subparser)
        return subparser

    add_command(
        "run", _run_reports, _add_delivery_file_args, _add_target_args, _add_year_arg
    )
    add_command("load", _load_raw_tables, _add_delivery_file_args, _add_target_args)
    add_command("publish", _publish, _add_source_args, _add_target_args, _add_year_arg)
    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query, _add_source_args, _add_output_args)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    _add_key_value_arg(
        query_parser, "--set", "a parameter of the query, such as year=2014"
    )

    add_command("sql", _run_sql, _add_source_args, _add_output_args).add_argument(
        "text"
    )
    add_command("check-inbox", _validate_inbox, _add_target_args).add_argument("files")
    add_command(
        "store-months", _write_monthly_partitions, _add_data_arg, _add_table_arg
    )
    add_command("merge-revisions", _merge_revisions, _add_data_arg, _add_table_arg)

    reload_parser = add_command(
        "reload-months", _overwrite_monthly_partitions, _add_data_arg, _add_table_arg
    )
    reload_parser.add_argument("months", nargs="+", type=year_month, metavar="YYYY-MM")

    delivery_parser = add_command(
        "add-delivery", _add_delivery, _add_data_arg, _add_table_arg
    )
    delivery_parser.add_argument(
        "--id", required=True, help="a name that identifies the delivery"
    )

    stream_parser = add_command("stream", _run_stream, _add_year_arg)
    stream_parser.add_argument("job", choices=REPORT_STREAMS + TABLE_STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument("--output", required=True, help="folder to keep current")
    stream_parser.add_argument(
        "--checkpoint", required=True, help="folder for the job's progress"
    )
    stream_parser.add_argument(
        "--data", help="data folder with the carrier and airport lists"
    )
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="use fewer than the session has"
    )
    return parser


def _add_data_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder with flights.parquet and the others"
    )


def _add_table_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="folder of the stored table")


def _add_year_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--year", type=int, default=REPORT_YEAR, help="of the on-time report"
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="write the result to this new Parquet folder")


def _add_source_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="data folder, or a folder that load has written"
    )
    source_group.add_argument("--flights", help="CSV file, folder or pattern")
    _add_delivery_options(parser)


def _add_delivery_file_args(parser: ArgumentParser) -> None:
    parser.add_argument("--flights", required=True, help="CSV file, folder or pattern")
    _add_delivery_options(parser)


def _add_delivery_options(parser: ArgumentParser) -> None:
    parser.add_argument("--lookups", help="folder of airlines.csv and airports.csv")
    parser.add_argument(
        "--fixed-layout",
        action="store_true",
        help="skip type inference for the flight files",
    )


def _add_target_args(parser: ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--folder", help="write Parquet tables under this folder")
    target_group.add_argument("--csv-folder", help="write CSV tables under this folder")
    target_group.add_argument(
        "--catalog", action="store_true", help="write to the session's catalog"
    )
    target_group.add_argument("--jdbc-url", help="write to this SQL database")
    target_group.add_argument(
        "--connector", help="write through the Spark connector of this name"
    )
    parser.add_argument("--database", default="", help="for --catalog and --jdbc-url")
    parser.add_argument("--schema", default="", help="for --catalog and --jdbc-url")
    _add_key_value_arg(parser, "--option", "for --jdbc-url and --connector")
    _add_key_value_arg(
        parser,
        "--secret",
        "a connector option and the environment variable that holds it",
    )
    parser.add_argument(
        "--nested-types", action="store_true", help="the connector can store lists"
    )
    parser.add_argument("--writes-at-once", type=int, default=1, help="for --connector")
    parser.add_argument(
        "--resumable",
        nargs=2,
        metavar=("JOURNAL_DIR", "RUN_ID"),
        help="skip the tables that this run has already written",
    )


def _add_key_value_arg(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=key_value,
        metavar="KEY=VALUE",
        help=help_text,
    )


def key_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE``."""
    key, value = text.split("=", 1)
    return key, value


def year_month(text: str) -> tuple[int, int]:
    """Parse ``YYYY-MM``."""
    year, month = text.split("-")
    return int(year), int(month)
