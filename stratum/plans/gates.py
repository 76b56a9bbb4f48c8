"""Gates: validate each typed table against its contract and log every run.

A gate job returns one row per check. It also appends one row to the run
log, which is the caller's if one is named: gates that are started one by one can share
it. A critical failure is what blocks the assets downstream of it (see
`gated_marts`), while warnings are logged and never block.
"""

from __future__ import annotations

from dataclasses import dataclass

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import marts
from stratum.operators.checks import RESULT_COLUMNS, GateOutcome, offending_rows, run_gate
from stratum.operators.publish import PublishOutcome, publish_gated
from stratum.plans.marts import typed_dimension, typed_fact
from stratum.retail import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_GEOLOCATION,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    FACT_ORDER_ITEMS,
    FACT_ORDER_PAYMENTS,
    FACT_ORDER_REVIEWS,
    FACT_ORDERS,
    FACTS,
    MART_CHECKS,
)
from stratum.session import new_run_folder, use_utc
from stratum.spec import Check, TableSpec

RUN_LOG_OUTPUT = ("asset", "overall_success", "n_critical_failed", "n_warning_failed", "blocked", "payload")


def _gate(spark: SparkSession, table: DataFrame, checks, asset: str, run_log: str | None) -> DataFrame:
    use_utc(spark)
    work = new_run_folder(spark, f"gate_{asset}")
    return run_gate(table, checks, asset, f"{work}/results", run_log or f"{work}/run_log").results.select(*RESULT_COLUMNS)


def _gate_fact(spark: SparkSession, data_dir: str, spec: TableSpec, run_log: str | None) -> DataFrame:
    return _gate(spark, typed_fact(spark, data_dir, spec), spec.checks, spec.name, run_log)


def _gate_dimension(spark: SparkSession, data_dir: str, spec: TableSpec, run_log: str | None) -> DataFrame:
    return _gate(spark, typed_dimension(spark, data_dir, spec), spec.checks, spec.name, run_log)


def gate_fact_orders(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Checks of the typed orders table."""
    return _gate_fact(spark, data_dir, FACT_ORDERS, run_log)


def gate_fact_order_items(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Checks of the typed order lines table."""
    return _gate_fact(spark, data_dir, FACT_ORDER_ITEMS, run_log)


def gate_fact_order_payments(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Checks of the typed payments table."""
    return _gate_fact(spark, data_dir, FACT_ORDER_PAYMENTS, run_log)


def gate_fact_order_reviews(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Checks of the typed reviews table."""
    return _gate_fact(spark, data_dir, FACT_ORDER_REVIEWS, run_log)


def gate_dim_customer(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Checks of the customer dimension."""
    return _gate_dimension(spark, data_dir, DIM_CUSTOMER, run_log)


def gate_dim_product(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Checks of the product dimension."""
    return _gate_dimension(spark, data_dir, DIM_PRODUCT, run_log)


def gate_dim_seller(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Checks of the seller dimension."""
    return _gate_dimension(spark, data_dir, DIM_SELLER, run_log)


def gate_dim_geolocation(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Checks of the geolocation dimension."""
    return _gate_dimension(spark, data_dir, DIM_GEOLOCATION, run_log)


def gate_dim_category(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Checks of the category dimension."""
    return _gate_dimension(spark, data_dir, DIM_CATEGORY, run_log)


def gate_daily_orders(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Checks of the daily orders mart candidate."""
    return _gate(spark, marts.daily_orders(typed_fact(spark, data_dir, FACT_ORDERS)), MART_CHECKS["daily_orders"],
                 "daily_orders", run_log)


def gate_delivery_performance(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """Checks of the weekly delivery mart candidate."""
    return _gate(spark, marts.delivery_performance(typed_fact(spark, data_dir, FACT_ORDERS)),
                 MART_CHECKS["delivery_performance"], "delivery_performance", run_log)


# The gates whose critical failures keep the marts from being built.
MART_INPUT_GATES = ("fact_orders", "dim_customer", "dim_product", "dim_seller", "dim_geolocation", "dim_category")


@dataclass(frozen=True)
class GatedRun:
    gates: dict[str, GateOutcome]
    marts: dict[str, PublishOutcome]
    run_log: str


def gated_marts(spark: SparkSession, orders: DataFrame, gates: dict[str, GateOutcome], work: str,
                run_log: str) -> dict[str, PublishOutcome]:
    """Build both marts only if every input gate passed; publish each only if its own gate passes."""
    inputs_pass = all(not gates[a].blocked for a in MART_INPUT_GATES)
    candidates = {"daily_orders": marts.daily_orders(orders), "delivery_performance": marts.delivery_performance(orders)}
    return {
        name: publish_gated(df, MART_CHECKS[name], name, f"{work}/marts/{name}", f"{work}/mart_work", run_log,
                            inputs_pass=inputs_pass)
        for name, df in candidates.items()
    }


def _typed_tables(spark: SparkSession, data_dir: str, work: str) -> dict[str, tuple[TableSpec, DataFrame]]:
    """The nine typed tables by name, each written once for all that its checks and marts take from it."""
    tables = {}
    for specs, build in ((FACTS, typed_fact), (DIMENSIONS, typed_dimension)):
        for spec in specs:
            build(spark, data_dir, spec).write.parquet(f"{work}/typed/{spec.name}")
            tables[spec.name] = spec, spark.read.parquet(f"{work}/typed/{spec.name}")
    return tables


def gate_everything(spark: SparkSession, data_dir: str) -> GatedRun:
    """Gate the nine typed tables, then build and gate the marts when the inputs pass."""
    use_utc(spark)
    work = new_run_folder(spark, "gated_run")
    run_log = f"{work}/run_log"
    typed = _typed_tables(spark, data_dir, work)
    gates = {name: run_gate(table, spec.checks, name, f"{work}/gates/{name}", run_log) for name, (spec, table) in typed.items()}
    published = gated_marts(spark, typed[FACT_ORDERS.name][1], gates, work, run_log)
    return GatedRun(gates, published, run_log)


def gate_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-log rows a full gated run appends: one per gate run, passed or failed."""
    run = gate_everything(spark, data_dir)
    return spark.read.parquet(run.run_log).select(*RUN_LOG_OUTPUT)


def gated_mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mart: whether the inputs passed, whether the candidate passed, and whether it was published."""
    run = gate_everything(spark, data_dir)
    rows = [(name, o.inputs_pass, o.candidate_pass, o.published) for name, o in run.marts.items()]
    return spark.createDataFrame(rows, "mart string, inputs_pass boolean, candidate_pass boolean, published boolean")


def _gated_tables(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame, tuple[Check, ...], tuple[str, ...]]]:
    """Name, rows, checks and natural key of the nine typed tables and both mart candidates."""
    use_utc(spark)
    typed = _typed_tables(spark, data_dir, new_run_folder(spark, "gated_tables"))
    orders = typed[FACT_ORDERS.name][1]
    return [(name, table, spec.checks, spec.keys) for name, (spec, table) in typed.items()] + [
        ("daily_orders", marts.daily_orders(orders), MART_CHECKS["daily_orders"], ("order_date", "order_status")),
        ("delivery_performance", marts.delivery_performance(orders), MART_CHECKS["delivery_performance"], ("week_start",)),
    ]


def gate_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed check of all gates, with its column, severity and extent.

    All gates run and are logged, even after one has failed. The report itself never
    stops; `run_nightly` does, with the same facts in its error.
    """
    work = new_run_folder(spark, "gate_failures")
    results = [run_gate(table, checks, asset, f"{work}/{asset}", f"{work}/run_log").results.withColumn("asset", F.lit(asset))
               for asset, table, checks, _ in _gated_tables(spark, data_dir)]
    share = F.when(F.col("check_type") != "row_count", F.try_divide("unexpected_count", "evaluated_count"))
    return reduce(DataFrame.unionByName, results).filter(~F.col("success")).select(
        "asset", "check_id", "check_type", "column_name", "severity", "evaluated_count", "unexpected_count",
        share.alias("unexpected_share"))


def gate_offending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows behind every gate check's unexpected count, by natural key, to be corrected at their source."""
    rows = [offending_rows(table, checks, keys).select(F.lit(asset).alias("asset"), "check_id", "severity", "row_key", "observed")
            for asset, table, checks, keys in _gated_tables(spark, data_dir)]
    return reduce(DataFrame.unionByName, rows)
