"""Command-line interface: run the pipeline or a single step, start a stream, or print a report."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import SOURCES, TABLES
from tillhouse.models import forecast, freight, late_delivery, segments
from tillhouse.monitoring import runs, watermarks
from tillhouse.monitoring.inventory import summarize_run
from tillhouse.plans.addresses import record_addresses
from tillhouse.plans.bronze import ALL_HISTORY, ingest_all
from tillhouse.plans.fact import (
    load_gold,
    load_resolved_fact,
    reload_fact_years,
    restate_fact,
)
from tillhouse.plans.loads import Retries
from tillhouse.plans.run import RunOptions, run_warehouse
from tillhouse.plans.silver import clean_all
from tillhouse.plans.summary import refresh_seller_sales
from tillhouse.quality import drift, keys, money, profile, rejects, timeline
from tillhouse.quality.checks import QualityGateError
from tillhouse.quality.gates import CHECKS, enforce_quality_gate
from tillhouse.reports import (
    customers,
    delivery,
    fulfilment,
    payments,
    products,
    revenue,
    sellers,
)
from tillhouse.reports.export import export_denormalized_star
from tillhouse.session import build_session
from tillhouse.sources.csv_files import CsvDelivery, HeaderError
from tillhouse.storage.upsert import ConstraintError
from tillhouse.storage.warehouse import NoWarehouseError, Warehouse
from tillhouse.streaming.customers import start_customer_survivors
from tillhouse.streaming.fact import start_fact_items
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.orders import (
    start_bronze_orders,
    start_clean_orders,
    start_daily_orders,
)
from tillhouse.streaming.payments import start_order_payment_match, start_payment_totals
from tillhouse.streaming.run import start_warehouse_run

logger = logging.getLogger("tillhouse")

REPORTS = {
    report.__name__: report
    for report in (
        revenue.revenue_by_month,
        revenue.revenue_by_day,
        revenue.revenue_by_category,
        revenue.revenue_by_customer_place,
        revenue.revenue_by_status,
        products.daily_product_sales,
        products.top_products_per_category,
        products.product_revenue_concentration,
        products.products_bought_together,
        sellers.seller_scorecard,
        delivery.delivery_delay_by_route,
        delivery.approx_delivery_time_quantiles,
        fulfilment.order_fulfilment_funnel,
        fulfilment.seller_handover_delays,
        payments.payment_type_mix,
        payments.item_payment_allocation,
        customers.customer_lifetime_value,
        customers.customer_cohort_retention,
        customers.approx_distinct_buyers,
        freight.freight_cost_regression,
        late_delivery.late_delivery_classifier,
        segments.customer_segments,
        forecast.category_revenue_forecast,
        profile.source_column_profile,
        profile.coercion_losses,
        profile.approx_hot_keys,
        profile.bronze_quality_checks,
        drift.export_quality_drift,
        timeline.order_timeline_anomalies,
        keys.duplicate_key_report,
        keys.orphan_key_report,
        keys.customer_identity_groups,
        money.order_payment_reconciliation,
        money.money_by_layer,
        rejects.silver_rejected_rows,
        rejects.fact_dropped_items,
        runs.run_log_health,
        runs.run_log_failure_streaks,
        runs.run_log_anomalies,
        watermarks.watermark_last_success,
        watermarks.orders_past_watermark,
        watermarks.watermark_lost_orders,
        watermarks.missed_order_updates,
    )
}

# Loaders for the Gold tables that are not part of a regular run.
OPTIONAL_LOADS = {
    "fact_resolved_customers": load_resolved_fact,
    "daily_seller_sales": refresh_seller_sales,
    "customer_address_history": record_addresses,
}

# Functions that start a streaming query, keyed by the target it updates.
STREAMS = {
    "warehouse": start_warehouse_run,
    "bronze_orders": start_bronze_orders,
    "fact_order_items": start_fact_items,
    "live_orders": start_clean_orders,
    "live_customers": start_customer_survivors,
    "live_payment_totals": start_payment_totals,
    "live_daily_orders": start_daily_orders,
    "live_order_payments": start_order_payment_match,
}

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if data validation fails or the warehouse is missing."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except (QualityGateError, ConstraintError, HeaderError, NoWarehouseError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, options: Namespace) -> None:
    """Load all layers from a folder of CSV files, with both quality gates."""
    warehouse = run_warehouse(
        spark,
        options.source,
        options.warehouse,
        run_id=options.run_id,
        file_names=dict(options.file),
        options=RunOptions(
            retries=Retries(options.retries, options.retry_wait),
            lookback=options.lookback,
            incremental=options.incremental,
        ),
    )
    summarize_run(warehouse).orderBy("layer", "table_name").show(truncate=False)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load Bronze from a folder of CSV files."""
    files = CsvDelivery(spark, options.source, dict(options.file))
    warehouse = Warehouse(spark, options.warehouse)
    ingest_all(warehouse, files, options.only or SOURCES, lookback=options.lookback)


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Rebuild Silver from the stored Bronze tables."""
    warehouse = Warehouse.existing(spark, options.warehouse)
    clean_all(warehouse, incremental=options.incremental)
    if options.quarantine:
        rejects.quarantine_rejected_lines(warehouse).show(truncate=False)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Upsert Gold from the stored Silver tables, without a quality gate."""
    load_gold(Warehouse.existing(spark, options.warehouse))


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh one of the optional Gold tables after a run."""
    OPTIONAL_LOADS[options.table](Warehouse.existing(spark, options.warehouse))


def _check(spark: SparkSession, options: Namespace) -> None:
    """Run the quality checks of one layer."""
    enforce_quality_gate(Warehouse.existing(spark, options.warehouse), options.layer)


def _stale(spark: SparkSession, options: Namespace) -> None:
    """List stale fact rows that no longer match Silver and that an upsert cannot fix."""
    _write_or_show(
        drift.find_stale_items(Warehouse.existing(spark, options.warehouse)), options
    )


def _reload_year(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the given order-year partitions of the fact table from Silver, in one step."""
    reload_fact_years(Warehouse.existing(spark, options.warehouse), options.years)


def _restate(spark: SparkSession, options: Namespace) -> None:
    """Sync the whole fact table with Silver by updating, moving and deleting stale rows."""
    restate_fact(Warehouse.existing(spark, options.warehouse))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small files."""
    Warehouse.existing(spark, options.warehouse).table(options.table).compact()


def _retired(spark: SparkSession, options: Namespace) -> None:
    """Print the data files that recent versions no longer reference. Nothing is deleted."""
    warehouse = Warehouse.existing(spark, options.warehouse)
    for name in warehouse.table_names():
        for path in warehouse.table(name).retired_files(options.keep_versions):
            print(path)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream incoming CSV files into one table or the whole warehouse."""
    landing_zone = Inbox(options.inbox, options.interval, options.files_per_batch)
    STREAMS[options.table](
        Warehouse(spark, options.warehouse), landing_zone
    ).awaitTermination()


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the star schema as one denormalized Parquet table."""
    export_denormalized_star(
        Warehouse.existing(spark, options.warehouse), options.target
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a report, audit or model on a warehouse or a folder of extracts."""
    _write_or_show(REPORTS[options.name](spark, options.folder), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Query the warehouse tables and the run log by name."""
    Warehouse.existing(spark, options.warehouse).register_views()
    _write_or_show(spark.sql(options.statement), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _lookback(days: str) -> timedelta:
    return ALL_HISTORY if days == "all" else timedelta(days=int(days))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_cmd(name: str, command: Command, *positionals: str) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for positional in positionals:
            sub.add_argument(positional)
        return sub

    run = add_cmd("run", _run, "source", "warehouse")
    run.add_argument("--run-id", help="name the run; starting it again then resumes it")
    run.add_argument(
        "--retries", type=int, default=0, help="further tries of a failed table load"
    )
    run.add_argument(
        "--retry-wait", type=float, default=Retries.wait_seconds, metavar="SECONDS"
    )
    ingest = add_cmd("ingest", _ingest, "source", "warehouse")
    ingest.add_argument(
        "--only", nargs="+", choices=SOURCES, help="load just these sources"
    )
    clean = add_cmd("clean", _clean, "warehouse")
    clean.add_argument(
        "--quarantine", action="store_true", help="also store the discarded lines"
    )
    for sub in (run, clean):
        sub.add_argument(
            "--incremental", action="store_true", help="clean only the new orders"
        )
    for sub in (run, ingest):
        sub.add_argument(
            "--lookback",
            type=_lookback,
            metavar="DAYS",
            help="also pick up late orders from this far behind the watermark, or 'all'",
        )
        sub.add_argument(
            "--file",
            nargs=2,
            action="append",
            default=[],
            metavar=("SOURCE", "NAME"),
            help="read a source from this file instead of SOURCE.csv",
        )

    add_cmd("load", _load, "warehouse")
    add_cmd("refresh", _refresh, "warehouse").add_argument(
        "table", choices=OPTIONAL_LOADS
    )
    add_cmd("check", _check, "warehouse").add_argument("layer", choices=CHECKS)
    add_cmd("reload-year", _reload_year, "warehouse").add_argument(
        "years", type=int, nargs="+"
    )
    add_cmd("restate", _restate, "warehouse")
    add_cmd("compact", _compact, "warehouse").add_argument("table", choices=TABLES)
    add_cmd("retired", _retired, "warehouse").add_argument(
        "--keep-versions", type=int, default=2
    )
    add_cmd("export", _export, "warehouse", "target")

    stream = add_cmd("stream", _stream, "inbox", "warehouse")
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument("--interval", help="keep running and look for files this often")
    stream.add_argument("--files-per-batch", type=int)

    report = add_cmd("report", _report, "folder")
    report.add_argument("name", choices=REPORTS)
    sql = add_cmd("sql", _sql, "warehouse", "statement")
    stale = add_cmd("stale", _stale, "warehouse")
    for sub in (report, sql, stale):
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument(
            "--rows", type=int, default=40, help="rows to print without --output"
        )
    return parser
