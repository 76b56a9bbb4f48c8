"""Plan shape: everything stays JVM-side, and scans read only the columns a report needs."""

from __future__ import annotations

import contextlib
import io

import pytest
from tablesets import data_dir

from stratum.plans import audit, marts
from stratum.spec import Check


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    marts.daily_revenue, marts.revenue_by_category, marts.seller_scorecard, marts.review_scores_by_category,
    marts.payment_mix_monthly, marts.approx_daily_unique_customers,
    audit.safe_cast_failures, audit.latest_item_versions,
    audit.late_review_arrivals,
])
def test_no_python_in_report_plans(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_report_scans_are_pruned(spark):
    plan = plan_text(audit.bronze_file_row_counts(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    # Only the two columns the report uses are read from each raw feed.
    assert schemas and all(line.split("struct<")[1].count(":") == 2 for line in schemas)


def test_checks_from_a_contract_dictionary():
    check = Check.from_dict({"id": "p", "type": "pair_order", "severity": "critical", "rationale": "r",
                             "kwargs": {"column_A": "a", "column_B": "b", "or_equal": True}})
    assert check.columns == ("a", "b") and check.severity == "critical" and check.or_equal
    ranged = Check.from_dict({"id": "r", "type": "between", "severity": "warning", "rationale": "r",
                              "kwargs": {"column": "x", "min_value": 0, "mostly": 0.99}})
    assert ranged.columns == ("x",) and ranged.min_value == 0 and ranged.mostly == 0.99


def test_current_state_reads_each_feed_once_and_combines_before_shuffles(spark):
    from stratum.plans.marts import typed_fact
    from stratum.retail import FACT_ORDERS

    physical = plan_text(typed_fact(spark, data_dir("sf0.001"), FACT_ORDERS)).split("\n\n")[0]
    lines = [line.strip(" +-:") for line in physical.splitlines()]
    assert physical.count("Scan parquet") == 1
    exchanges = [i for i, line in enumerate(lines) if line.startswith("Exchange")]
    assert len(exchanges) == 2
    # Directly below each exchange sits a partial aggregate, so a hot key is combined before the shuffle.
    assert all("Aggregate" in lines[i + 1] for i in exchanges)
