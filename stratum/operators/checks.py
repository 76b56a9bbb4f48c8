"""Data-quality checks over a whole table, and the gate built on them.

All row-level checks of a suite are fused into one aggregation, so a suite
costs one scan; each uniqueness check adds one aggregation by its columns
(partially aggregated before the shuffle). Results stay a DataFrame with one
row per check; only the one-row verdict of a gate reaches the driver.

Semantics per check type:

| type | evaluated rows | unexpected rows |
|---|---|---|
| not_null | all | nulls |
| between | non-null | outside the inclusive bounds, or NaN |
| in_set | non-null | not in the set (exact text) |
| unique | non-null | every row of a repeated value |
| compound_unique | any key column non-null | every row of a repeated combination |
| pair_order | both values present | A below B (or equal, when equality is not allowed) |
| row_count | all (unexpected is 0) | passes when the count lies within the bounds |

A check succeeds when nothing is evaluated or when
(evaluated - unexpected) / evaluated >= mostly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.spec import Check

RESULT_COLUMNS = (
    "check_id", "check_type", "column_name", "severity", "mostly",
    "element_count", "evaluated_count", "unexpected_count", "success",
)
RUN_LOG_COLUMNS = (
    "run_ts", "tool", "asset", "overall_success", "n_critical_failed", "n_warning_failed", "blocked", "payload",
)
TOOL = "stratum.checks"
# Two appends to one folder at the same time would clear each other's unfinished files.
_APPENDING = Lock()


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def _row_level(df: DataFrame, check: Check) -> tuple[Column, Column]:
    """Whether a row is evaluated by a row-level check, and whether an evaluated row is unexpected."""
    t = check.check_type
    if t == "row_count":
        return F.lit(True), F.lit(False)
    c = F.col(check.columns[0])
    if t == "not_null":
        return F.lit(True), c.isNull()
    if t == "between":
        bad = F.isnan(c) if _is_floating(df, check.columns[0]) else F.lit(False)
        if check.min_value is not None:
            bad = bad | (c < F.lit(check.min_value))
        if check.max_value is not None:
            bad = bad | (c > F.lit(check.max_value))
        return c.isNotNull(), bad
    if t == "in_set":
        return c.isNotNull(), ~c.isin(list(check.value_set))
    if t == "pair_order":
        other = F.col(check.columns[1])
        return c.isNotNull() & other.isNotNull(), (c < other) if check.or_equal else (c <= other)
    raise ValueError(f"{check.check_type} is not a row-level check")


def offending_rows(df: DataFrame, checks: Sequence[Check], keys: Sequence[str]) -> DataFrame:
    """The rows behind each check's unexpected count, by the natural key `keys`; one row per check that a row fails.

    Row-level checks share one scan. Row-count checks have no such rows.
    """
    def as_key(column: str) -> Column:
        # Days and weeks are days, whether stored as dates or as timestamps.
        day = isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType))
        return F.date_format(column, "yyyy-MM-dd") if day else F.col(column).cast("string")

    def entry(check: Check) -> Column:
        observed = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in check.columns]
        return F.struct(F.lit(check.check_id).alias("check_id"), F.lit(check.severity).alias("severity"),
                        F.array(*map(as_key, keys)).alias("row_key"),
                        F.concat_ws(", ", *observed).alias("observed"))

    repeats = [c for c in checks if c.check_type in ("unique", "compound_unique")]
    hits = [F.when(evaluated & unexpected, entry(check)) for check in checks
            if check not in repeats and check.check_type != "row_count"
            for evaluated, unexpected in [_row_level(df, check)]]
    found = df.select(F.inline(F.array_compact(F.array(*hits or [F.when(F.lit(False), entry(checks[0]))]))))
    for check in repeats:
        repeated = (df.dropna("all", subset=list(check.columns)).groupBy(*[F.col(c).alias(f"__{c}") for c in check.columns])
                    .agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
        same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in check.columns]
        found = found.unionByName(df.join(repeated, same, "left_semi").select(entry(check).alias("e")).select("e.*"))
    return found


def _result_struct(check: Check, element: Column, evaluated: Column, unexpected: Column) -> Column:
    return F.struct(
        F.lit(check.check_id).alias("check_id"),
        F.lit(check.check_type).alias("check_type"),
        F.lit(check.column_name).alias("column_name"),
        F.lit(check.severity).alias("severity"),
        F.lit(float(check.mostly)).alias("mostly"),
        F.lit(check.min_value).cast("double").alias("min_value"),
        F.lit(check.max_value).cast("double").alias("max_value"),
        element.cast("bigint").alias("element_count"),
        evaluated.cast("bigint").alias("evaluated_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        F.lit(check.rationale).alias("rationale"),
    )


def _uniqueness(df: DataFrame, check: Check) -> DataFrame:
    cols = list(check.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    present = F.lit(False)
    for c in cols:
        present = present | F.col(c).isNotNull()
    row = _result_struct(
        check,
        F.coalesce(F.sum("__n"), F.lit(0)),
        F.coalesce(F.sum(F.when(present, F.col("__n"))), F.lit(0)),
        F.coalesce(F.sum(F.when(present & (F.col("__n") > 1), F.col("__n"))), F.lit(0)),
    )
    return counted.agg(row.alias("r")).select("r.*")


def validate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check with counts and outcome (columns `RESULT_COLUMNS` plus bounds and rationale)."""
    parts: list[DataFrame] = []
    row_checks = [c for c in checks if c.check_type not in ("unique", "compound_unique")]
    if row_checks:
        aggs = [F.count(F.lit(1)).alias("__total")]
        for i, check in enumerate(row_checks):
            evaluated, unexpected = _row_level(df, check)
            aggs += [F.count_if(evaluated).alias(f"__e{i}"), F.count_if(evaluated & unexpected).alias(f"__u{i}")]
        fused = df.agg(*aggs)
        structs = [
            _result_struct(check, F.col("__total"), F.col(f"__e{i}"), F.col(f"__u{i}"))
            for i, check in enumerate(row_checks)
        ]
        parts.append(fused.select(F.inline(F.array(*structs))))
    for check in checks:
        if check.check_type in ("unique", "compound_unique"):
            parts.append(_uniqueness(df, check))
    if not parts:
        raise ValueError("a suite needs at least one check")
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    share_ok = F.try_divide(F.col("evaluated_count") - F.col("unexpected_count"), F.col("evaluated_count")) \
        >= F.col("mostly")
    bounds_ok = (F.col("min_value").isNull() | (F.col("element_count") >= F.col("min_value"))) & \
        (F.col("max_value").isNull() | (F.col("element_count") <= F.col("max_value")))
    success = F.when(F.col("check_type") == "row_count", bounds_ok) \
        .otherwise((F.col("evaluated_count") == 0) | share_ok)
    return results.withColumn("success", success)


def run_summary(results: DataFrame, asset: str, run_ts: Column | None = None) -> DataFrame:
    """One run-log row summarising a gate run; `payload` holds every check row as JSON text."""
    run_ts = F.current_timestamp() if run_ts is None else run_ts
    failed = ~F.col("success")
    payload_row = F.struct(*[F.col(c) for c in RESULT_COLUMNS], F.col("rationale"))
    summary = results.agg(
        F.bool_and("success").alias("overall_success"),
        F.count_if(failed & (F.col("severity") == "critical")).cast("int").alias("n_critical_failed"),
        F.count_if(failed & (F.col("severity") == "warning")).cast("int").alias("n_warning_failed"),
        F.to_json(F.sort_array(F.collect_list(payload_row))).alias("payload"),
    )
    return summary.select(
        run_ts.alias("run_ts"), F.lit(TOOL).alias("tool"), F.lit(asset).alias("asset"),
        "overall_success", "n_critical_failed", "n_warning_failed",
        (F.col("n_critical_failed") > 0).alias("blocked"), "payload",
    )


def outcome_trend(run_log: DataFrame) -> DataFrame:
    """Each check's outcome in the last two logged runs of its asset: whether it broke, was repaired, or stayed as it was.

    Checks that only one of the two runs has are left out, as are assets that ran once.
    """
    newest = Window.partitionBy("asset").orderBy(F.desc("run_ts"))
    checks = "array<struct<check_id string, severity string, unexpected_count bigint, success boolean>>"
    told = (run_log.withColumn("age", F.row_number().over(newest)).where("age <= 2")
            .select("asset", "age", F.inline(F.from_json("payload", checks))))
    after = told.where("age = 1").select("asset", "check_id", "severity", F.col("success").alias("success_after"), F.col("unexpected_count").alias("unexpected_after"))
    before = told.where("age = 2").select("asset", "check_id", F.col("success").alias("success_before"), F.col("unexpected_count").alias("unexpected_before"))
    change = (F.when(F.col("success_before") & ~F.col("success_after"), "broken").when(~F.col("success_before") & F.col("success_after"), "repaired")
              .when(F.col("success_after"), "passing").otherwise("failing"))
    return after.join(before, ["asset", "check_id"]).select(
        "asset", "check_id", "severity", "success_before", "success_after", "unexpected_before", "unexpected_after", change.alias("change"))


@dataclass(frozen=True)
class GateOutcome:
    """Outcome of one gate run: the check rows and the verdict."""

    asset: str
    results: DataFrame
    n_critical_failed: int
    n_warning_failed: int

    @property
    def blocked(self) -> bool:
        return self.n_critical_failed > 0

    @property
    def overall_success(self) -> bool:
        return self.n_critical_failed == 0 and self.n_warning_failed == 0

    def raise_if_blocked(self) -> None:
        if self.blocked:
            failed = self.results.where(~F.col("success") & (F.col("severity") == "critical"))
            raise GateFailed(self.asset, failed.drop("rationale").collect())


class GateFailed(RuntimeError):
    """A critical check failed; `failures` has the row of each such check, with its columns and counts."""

    def __init__(self, asset: str, failures: list[Row]) -> None:
        told = "; ".join(", ".join(f"{k} {v}" for k, v in row.asDict().items() if v is not None) for row in failures)
        super().__init__(f"gate for {asset} failed {len(failures)} critical check(s): {told}")
        self.asset = asset
        self.failures = failures


def run_gate(table: DataFrame, checks: Sequence[Check], asset: str, results_path: str,
             run_log_path: str) -> GateOutcome:
    """Validate `table`, store its check rows, append one run-log row, and return the verdict.

    Passing and failing runs are both logged. The check rows are written
    once and read back, so the log and the verdict see the same numbers.
    Gates of one process may run at the same time and share a log.
    Callers that must stop on a critical failure call `raise_if_blocked`.
    """
    spark = table.sparkSession
    validate(table, checks).write.mode("overwrite").parquet(results_path)
    results = spark.read.parquet(results_path)
    summary = run_summary(results, asset)
    with _APPENDING:
        summary.write.mode("append").parquet(run_log_path)
    row = results.agg(
        F.count_if(~F.col("success") & (F.col("severity") == "critical")).alias("c"),
        F.count_if(~F.col("success") & (F.col("severity") == "warning")).alias("w"),
    ).first()
    return GateOutcome(asset, results, int(row["c"]), int(row["w"]))
