"""Check semantics on small tables: every type passing and failing, and the edge cases."""

from __future__ import annotations

import contextlib
import io

import pytest

from stratum.operators.checks import run_gate, validate
from stratum.session import side_by_side
from stratum.spec import Check


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue().split("\n\n")[0]


def results(spark, rows, ddl, checks):
    return {r["check_id"]: r for r in validate(spark.createDataFrame(rows, ddl), checks).collect()}


def test_each_check_type_passes_and_fails(spark):
    rows = [(1, "a", 1.0, 3, 1), (2, "b", 2.0, 2, 2), (2, "z", None, 1, 5), (None, None, float("nan"), None, 1)]
    ddl = "k int, s string, x double, a int, b int"
    checks = [
        Check("nn", "not_null", ("k",)),
        Check("between", "between", ("x",), min_value=0, max_value=5),
        Check("in_set", "in_set", ("s",), value_set=("a", "b")),
        Check("unique", "unique", ("k",)),
        Check("compound", "compound_unique", ("k", "s")),
        Check("pair", "pair_order", ("a", "b")),
        Check("rows_ok", "row_count", (), min_value=1, max_value=4),
        Check("rows_bad", "row_count", (), min_value=5),
    ]
    got = results(spark, rows, ddl, checks)
    assert (got["nn"]["evaluated_count"], got["nn"]["unexpected_count"], got["nn"]["success"]) == (4, 1, False)
    # NaN is non-null, so it is evaluated and unexpected.
    assert (got["between"]["evaluated_count"], got["between"]["unexpected_count"]) == (3, 1)
    assert (got["in_set"]["evaluated_count"], got["in_set"]["unexpected_count"]) == (3, 1)
    # Every row of a repeated value is unexpected, not just the extra copies.
    assert (got["unique"]["evaluated_count"], got["unique"]["unexpected_count"]) == (3, 2)
    assert (got["compound"]["evaluated_count"], got["compound"]["unexpected_count"]) == (3, 0)
    assert got["compound"]["success"]
    # (3, 1) and (2, 2) hold since equality is allowed; (1, 5) does not; the null row is skipped.
    assert (got["pair"]["evaluated_count"], got["pair"]["unexpected_count"]) == (3, 1)
    assert got["rows_ok"]["success"] and not got["rows_bad"]["success"]
    assert all(r["element_count"] == 4 for r in got.values())
    assert got["rows_ok"]["column_name"] == "(table-level)" and got["compound"]["column_name"] == "k,s"


@pytest.mark.parametrize("bad, passes", [(1, True), (2, False)])
def test_mostly_is_a_lower_bound_on_the_passing_share(spark, bad, passes):
    rows = [(i,) for i in range(100 - bad)] + [(1000,) for _ in range(bad)]
    got = results(spark, rows, "v int", [Check("m", "between", ("v",), mostly=0.99, min_value=0, max_value=100)])
    assert got["m"]["success"] is passes


def test_bounds_are_inclusive_and_empty_tables_pass_all_but_row_count(spark):
    got = results(spark, [(0,), (10,)], "v int", [Check("b", "between", ("v",), min_value=0, max_value=10)])
    assert got["b"]["success"]
    empty = results(spark, [], "v int", [Check("b", "between", ("v",), min_value=0), Check("u", "unique", ("v",)),
                                         Check("r", "row_count", (), min_value=1)])
    assert empty["b"]["success"] and empty["u"]["success"] and not empty["r"]["success"]
    nulls = results(spark, [(None,), (None,)], "v int", [Check("u", "unique", ("v",)), Check("n", "not_null", ("v",))])
    assert nulls["u"]["success"] and nulls["u"]["evaluated_count"] == 0 and not nulls["n"]["success"]


def test_gate_blocks_only_on_critical_failures_and_logs_every_run(spark, scratch):
    df = spark.createDataFrame([(1,), (1,)], "k int")
    warn = run_gate(df, [Check("u", "unique", ("k",), "warning")], "t", f"{scratch}/r1", f"{scratch}/log")
    assert not warn.blocked and not warn.overall_success
    crit = run_gate(df, [Check("u", "unique", ("k",), "critical")], "t", f"{scratch}/r2", f"{scratch}/log")
    assert crit.blocked
    log = spark.read.parquet(f"{scratch}/log").collect()
    assert len(log) == 2 and sorted(r["blocked"] for r in log) == [False, True]
    assert all(not r["overall_success"] for r in log) and all('"check_id":"u"' in r["payload"] for r in log)


def test_row_level_checks_share_one_scan(spark, scratch):
    path = f"{scratch}/t"
    spark.range(50).selectExpr("id", "id % 3 AS g").write.parquet(path)
    checks = [Check("a", "not_null", ("id",)), Check("b", "between", ("g",), min_value=0, max_value=2),
              Check("c", "in_set", ("g",), value_set=("0", "1"))]
    assert plan_text(validate(spark.read.parquet(path), checks)).count("Scan parquet") == 1


def test_unknown_check_types_are_rejected():
    with pytest.raises(ValueError):
        Check("x", "looks_fine", ("a",))


def test_trend_compares_the_last_two_runs_of_the_log(spark, scratch):
    from stratum.operators.checks import outcome_trend, run_gate

    checks = [Check("k_known", "not_null", ("k",)), Check("v_small", "between", ("v",), max_value=5, severity="critical"),
              Check("k_once", "unique", ("k",)), Check("some", "row_count", min_value=1)]
    nights = [[("a", 1)], [(None, 9), ("a", 1), ("a", 2)], [("a", 9), ("b", 7), ("a", 1)]]
    for rows in nights:
        run_gate(spark.createDataFrame(rows, "k string, v int"), checks, "t", f"{scratch}/r", f"{scratch}/log")
    run_gate(spark.range(1).selectExpr("'a' k", "1 v"), checks, "ran_once", f"{scratch}/r", f"{scratch}/log")
    told = {r.check_id: (r.unexpected_before, r.unexpected_after, r.change) for r in outcome_trend(spark.read.parquet(f"{scratch}/log")).collect()}
    assert told == {"k_known": (1, 0, "repaired"), "v_small": (1, 2, "failing"), "k_once": (2, 2, "failing"), "some": (0, 0, "passing")}


def test_gates_started_one_by_one_share_a_run_log(spark, scratch):
    from tablesets import data_dir

    from stratum.plans import gates

    for gate in (gates.gate_dim_seller, gates.gate_daily_orders, gates.gate_dim_seller):
        gate(spark, data_dir("sf0.001"), f"{scratch}/log")
    assert sorted(r.asset for r in spark.read.parquet(f"{scratch}/log").collect()) == ["daily_orders", "dim_seller", "dim_seller"]


def test_gates_that_run_at_the_same_time_share_a_log(spark, scratch):
    checks = [Check("nn", "not_null", ("id",))]
    gate = lambda asset: lambda: run_gate(spark.range(3), checks, asset, f"{scratch}/{asset}", f"{scratch}/log")
    outcomes = side_by_side(spark, [gate(f"t{i}") for i in range(12)])
    assert [o.asset for o in outcomes] == [f"t{i}" for i in range(12)]
    assert sorted(r.asset for r in spark.read.parquet(f"{scratch}/log").collect()) == sorted(o.asset for o in outcomes)
