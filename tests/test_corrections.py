"""Landing files taken back and rejected amounts repaired, in the stored tables."""

from __future__ import annotations

import pytest

from stratum.functions.parse import brazilian_amount

# Made-up payments of three landing files.
ROWS = [("o1", 1, "10.00", "f1"), ("o1", 1, "11.00", "f2"), ("o2", 1, "5.00", "f2"), ("o3", 1, "R$ 1.234,50", "f2"),
        ("o1", 1, "R$ 9,00", "f1b"), ("o4", 1, "7,5", "f1"), ("o4", 1, "8.00", "f3"), ("o5", 1, "five", "f3"), (None, 1, "1,00", "f2")]


def test_brazilian_amounts(spark):
    texts = ["R$ 1.234,50", " 1.234.567 ", "12,345", "R$7", "12.34,5", "1234.567", "-5,00", "", "R$", ",5", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(brazilian_amount("t")).collect()
    assert [r[0] for r in got] == ["1234.50", "1234567", "12.345", "7", None, None, None, None, None, None, None]
