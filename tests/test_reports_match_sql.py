"""Every report with a SQL statement of its result matches DuckDB over the same raw tables."""

from __future__ import annotations

import pytest
from tablesets import data_dir
from oracle import compare

from stratum.plans import  gates, marts
from stratum.plans.reference_sql import ORACLES


def test_run_log_counts_match_sql(spark):
    from stratum.plans.reference_sql import GATE_RUN_LOG_COUNTS_SQL

    folder = data_dir("sf0.001")
    ok, message = compare(gates.gate_run_log(spark, folder).drop("payload"), folder, GATE_RUN_LOG_COUNTS_SQL)
    assert ok, message
