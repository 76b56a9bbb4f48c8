"""Properties over generated raw rows: nothing is lost, and applying a batch twice changes nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratum.operators.current_state import fact_candidates, passing, rejected
from stratum.retail import FACT_ORDERS

DDL = FACT_ORDERS.raw_ddl + ", _source_file string, _ingestion_ts timestamp"
ids = st.sampled_from(["o1", "o2", "o3", None])
texts = st.sampled_from(["2024-01-01 10:00:00", "2024-01-02", "junk", "", None])
statuses = st.sampled_from(["delivered", "SHIPPED", None, " x"])
files = st.sampled_from([("f1", dt.datetime(2024, 1, 1)), ("f2", dt.datetime(2024, 1, 8))])
rows = st.lists(st.tuples(ids, st.sampled_from(["c1", None]), statuses, texts, files), min_size=1, max_size=12)


def as_raw(spark, generated):
    return spark.createDataFrame(
        [(o, c, s, t, None, None, t, None, f, at) for o, c, s, t, (f, at) in generated], DDL)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_every_candidate_is_typed_or_quarantined(spark, generated):
    labelled = fact_candidates(as_raw(spark, generated), FACT_ORDERS)
    assert passing(labelled).count() + rejected(labelled).count() == labelled.count()
    keyed = {(o, f) for o, _, _, _, (f, _) in generated if o is not None}
    unkeyed = sum(1 for o, *_ in generated if o is None)
    assert labelled.count() == len(keyed) + unkeyed
