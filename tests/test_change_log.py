"""Tables that store batches of changes: the same rows as a full merge, at the cost of the batch."""

from __future__ import annotations

import random

import pytest
from stratum.sources.versions import read_newest, write_version

ROWS = "k int, at int, v string"


def test_readers_find_a_whole_version_at_any_time(spark, scratch):
    assert read_newest(spark, f"{scratch}/mart") is None
    write_version(spark.range(3), f"{scratch}/mart")
    with pytest.raises(Exception):
        write_version(spark.range(3).selectExpr("raise_error('made up') as id"), f"{scratch}/mart")
    assert read_newest(spark, f"{scratch}/mart").count() == 3
    write_version(spark.range(5), f"{scratch}/mart")
    assert read_newest(spark, f"{scratch}/mart").count() == 5
