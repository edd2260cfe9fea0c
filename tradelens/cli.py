"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelens.defaults import WELCOME_OFFER
from tradelens.plans import audit, churn, loads, reports, star_schema, warehouse
from tradelens.plans.incremental import IncrementalUserDaily
from tradelens.plans.nightly import STEPS, NightlyRun
from tradelens.plans.publishing import show
from tradelens.queries import all_queries
from tradelens.session import build_session
from tradelens.sources import jdbc, schema
from tradelens.sources.base import Source
from tradelens.sources.catalog import Namespace
from tradelens.sources.parquet import Folder
from tradelens.sources.scratch import discard_scratch
from tradelens.sources.views import sql_over_views
from tradelens.streaming.deposits import DepositActivationStream
from tradelens.streaming.fills import HourlyBarStream, TurnoverAlertStream
from tradelens.streaming.job import MAX_BATCH_BYTES
from tradelens.streaming.orders import OrderStatusMixStream
from tradelens.streaming.trades import (
    RevenueDailyStream,
    RfmMetricsStream,
    TradeDetailStream,
)

log = logging.getLogger(__name__)

Command = Callable[[Source, argparse.Namespace], None]

TABLES = {table.name: table for table in schema.STAR_SCHEMA + schema.FEEDS}

STREAMS = {
    "trade-detail": TradeDetailStream,
    "revenue-daily": RevenueDailyStream,
    "rfm-metrics": RfmMetricsStream,
    "turnover-alerts": TurnoverAlertStream,
    "hourly-bars": HourlyBarStream,
    "order-status-mix": OrderStatusMixStream,
    "deposit-to-trade": DepositActivationStream,
}

OPTIONS = {
    "--target": {"required": True, "help": "folder to write to"},
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "reporting date, as yyyy-mm-dd",
    },
    "--first-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day of the calendar dimension",
    },
    "--database": {
        "default": "exchange",
        "help": "catalog database, or the prefix of the four layers' databases",
    },
    "--replace": {"action": "store_true", "help": "replace tables that exist"},
    "--experiment": {"default": WELCOME_OFFER, "help": "experiment to test"},
    "--batches": {
        "type": int,
        "default": 1,
        "help": "number of batches to apply the feed in",
    },
    "--stop-after": {
        "choices": STEPS,
        "default": STEPS[-1],
        "help": "last step to run",
    },
    "--retry-delay": {
        "type": float,
        "default": 180,
        "help": "seconds before a failed stage is tried again",
    },
    "--mart-url": {
        "help": "JDBC URL of a database whose table rfm_scores is replaced as well"
    },
    "--landing": {
        "required": True,
        "help": "folder in which each input table's files arrive",
    },
    "--interval": {
        "help": "keep running with a batch this often, such as '1 minute'; by default, catch up and stop"
    },
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
    "--max-rows": {
        "type": int,
        "default": 1000,
        "help": "rows to show without --output; 0 shows all (default: 1000)",
    },
    "--max-batch-bytes": {
        "type": int,
        "default": MAX_BATCH_BYTES,
        "help": "bytes of landed files that a batch takes",
    },
    "--by-date": {
        "action": "store_true",
        "help": "cluster the detail layer's files by date",
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--table": {
        "action": "append",
        "required": True,
        "choices": TABLES,
        "help": "table that the SQL reads",
    },
    "--step": {
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "SQL"),
        "help": "intermediate result to name",
    },
    "stream": {"choices": STREAMS},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "Spark SQL"},
}


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        show(df, args.max_rows or None)


def _require_folder_source(source: Source) -> Folder:
    if not isinstance(source, Folder):
        raise SystemExit("this command needs a folder as its source")
    return source


def load_star_schema(source: Source, args: argparse.Namespace) -> None:
    """Create the star schema's eight tables and load them."""
    database = Namespace(source.spark, args.database, args.target)
    tables = star_schema.load_star_schema(
        source, database, args.first_day, args.as_of, args.replace
    )
    show(star_schema.load_summary(tables))


def audit_constraints(source: Source, args: argparse.Namespace) -> None:
    """Report natural key, enum and length constraint violations, and orphaned rows."""
    show(
        audit.audit_constraints(source, args.target).orderBy(
            "table_name", "column_name", "rule"
        )
    )


def load_trades(source: Source, args: argparse.Namespace) -> None:
    """Append the trade feed's new trades to the stored trade table."""
    show(
        loads.load_trade_feed(source.trade_feed, source.trades, args.target)
        .outcomes.groupBy("outcome")
        .count()
    )


def merge_orders(source: Source, args: argparse.Namespace) -> None:
    """Merge the order feed into the stored order table."""
    loads.merge_order_feed(source.order_feed, source.orders, args.target)


def merge_users(source: Source, args: argparse.Namespace) -> None:
    """Merge the user feed into the stored user dimension."""
    loads.merge_user_feed(source.user_feed, source.users, args.target)


def build_warehouse(source: Source, args: argparse.Namespace) -> None:
    """Rebuild and validate the four warehouse layers; fail if any data quality check fails."""
    target_warehouse = warehouse.Warehouse(
        source.spark, args.target, args.database, args.by_date
    )
    warehouse.build_warehouse(target_warehouse, source, args.as_of)
    report = warehouse.publish_checks(target_warehouse, args.target)
    show(report)
    warehouse.require_open_gate(report)


def update_user_daily(source: Source, args: argparse.Namespace) -> None:
    """Incrementally update the daily user summary from the trade feed."""
    IncrementalUserDaily(source, args.target).update(source.trade_feed, args.batches)


def nightly(source: Source, args: argparse.Namespace) -> None:
    """Run or resume the nightly load, build, test, analysis and churn stages."""
    run = NightlyRun(
        source,
        args.target,
        args.as_of,
        args.experiment,
        args.database,
        args.retry_delay,
        args.by_date,
    )
    run.run(args.stop_after)


def business_suite(source: Source, args: argparse.Namespace) -> None:
    """Publish the twelve standard business reports."""
    reports.run_business_suite(source, args.target, args.as_of)


def analyst_digest(source: Source, args: argparse.Namespace) -> None:
    """Publish the analyst's daily tables and key metrics."""
    reports.run_analyst_digest(source, args.target, args.experiment)


def growth_report(source: Source, args: argparse.Namespace) -> None:
    """Publish the growth report's tables and findings."""
    reports.run_growth_report(source, args.target, args.as_of, args.experiment)


def rfm_revenue(source: Source, args: argparse.Namespace) -> None:
    """Publish the per-user RFM score mart, and report fees by asset and by segment."""
    scores = reports.run_rfm_revenue(source, args.target, args.as_of)["rfm_scores"]
    if args.mart_url:
        jdbc.overwrite_jdbc(
            scores, jdbc.session_database(source.spark, args.mart_url), "rfm_scores"
        )


def churn_models(source: Source, args: argparse.Namespace) -> None:
    """Train and evaluate both churn models, and score every user."""
    churn.run_churn_models(source, args.target, args.as_of)


def train_churn(source: Source, args: argparse.Namespace) -> None:
    """Train the logistic churn model on data as of the reporting date, and save it."""
    churn.train_churn_model(source, args.model, args.as_of)


def score_churn(source: Source, args: argparse.Namespace) -> None:
    """Score every user with a saved churn model."""
    churn.score_churn(source, args.model, args.target, args.as_of)


def winback(source: Source, args: argparse.Namespace) -> None:
    """Publish the list of high-fee users to win back."""
    churn.run_winback(source, args.target, args.as_of)


def stream(source: Source, args: argparse.Namespace) -> None:
    """Run a streaming job over the files in a landing folder."""
    job = STREAMS[args.stream](source, args.landing, args.target, args.max_batch_bytes)
    if args.interval:
        job.start(processingTime=args.interval)
        source.spark.streams.awaitAnyTermination()
    else:
        job.drain()


def query(source: Source, args: argparse.Namespace) -> None:
    """Run one of the built-in queries."""
    _write_or_show(
        all_queries()[args.query](
            source.spark, _require_folder_source(source).location
        ),
        args,
    )


def sql(source: Source, args: argparse.Namespace) -> None:
    """Run ad hoc SQL against the source tables."""
    tables = {name: source.read(TABLES[name]) for name in args.table}
    _write_or_show(
        sql_over_views(source.spark, args.statement, tables, dict(args.step or ())),
        args,
    )


COMMANDS: dict[Command, tuple[str, ...]] = {
    load_star_schema: ("--target", "--database", "--first-day", "--as-of", "--replace"),
    audit_constraints: ("--target",),
    load_trades: ("--target",),
    merge_orders: ("--target",),
    merge_users: ("--target",),
    build_warehouse: ("--target", "--as-of", "--database", "--by-date"),
    update_user_daily: ("--target", "--batches"),
    nightly: (
        "--target",
        "--as-of",
        "--experiment",
        "--database",
        "--stop-after",
        "--retry-delay",
        "--by-date",
    ),
    business_suite: ("--target", "--as-of"),
    analyst_digest: ("--target", "--experiment"),
    growth_report: ("--target", "--as-of", "--experiment"),
    rfm_revenue: ("--target", "--as-of", "--mart-url"),
    churn_models: ("--target", "--as-of"),
    train_churn: ("--model", "--as-of"),
    score_churn: ("--model", "--target", "--as-of"),
    winback: ("--target", "--as-of"),
    stream: ("stream", "--landing", "--target", "--interval", "--max-batch-bytes"),
    query: ("query", "--output", "--max-rows"),
    sql: ("statement", "--table", "--step", "--output", "--max-rows"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tradelens", description="Analytics jobs for a trading platform."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="folder of Parquet tables, or a JDBC URL"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(command=command)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit code: 1 if validation fails or the output already exists, else 0."""
    if args.source.startswith("jdbc:"):
        source: Source = jdbc.DatabaseSource(
            spark, jdbc.session_database(spark, args.source)
        )
    else:
        source = Folder(spark, args.source, verify=True)
    try:
        args.command(source, args)
    except (
        warehouse.GateClosed,
        star_schema.ConstraintViolation,
        schema.SchemaMismatch,
        FileExistsError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradelens").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            return run(spark, args)
        finally:
            discard_scratch(spark)
