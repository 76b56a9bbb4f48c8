"""History replay: the landing CSV reads back to exactly the dated rows, one folder per window."""

from __future__ import annotations
from stratum.sources.files import landing_inventory, list_files


def test_missing_landing_reads_as_not_landed(spark, scratch):
    inventory = landing_inventory(spark, f"{scratch}/nowhere", ["orders"]).collect()
    assert [(r["window_folders"], r["landed"]) for r in inventory] == [(0, False)]
    assert list_files(spark, f"{scratch}/nowhere") is None
