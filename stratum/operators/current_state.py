"""From raw rows to typed current-state rows, as one lazy plan.

The same functions serve a single micro-batch and a whole history: a
landing file (`_source_file`) is the unit of arrival, so applying a batch of
many files at once gives the same table as applying them one at a time in
arrival order.

Per landing file, rows with a null key column stand alone; the rest
collapse to one candidate per key (the greatest by the remaining raw columns
as text, nulls lowest). Candidates are typed, then labelled by the hard
rules. A key's current row is its passing candidate from the latest file by
(`_ingestion_ts`, `_source_file`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.conform import conform_geolocation, conform_rows
from stratum.operators.dedupe import greatest_per_key, latest_per_key
from stratum.operators.quarantine import REASON, tag_hard_rules
from stratum.spec import TableSpec

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingestion_ts"
ARRIVAL = (INGESTED_AT, SOURCE_FILE)


def fact_candidates(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed candidates of every landing file in `raw`, each labelled with its first broken rule."""
    rows = raw.select(*spec.raw_columns, SOURCE_FILE, INGESTED_AT)
    group = spec.keys + (SOURCE_FILE, INGESTED_AT)
    candidates = greatest_per_key(rows, group, spec.payload_columns)
    return tag_hard_rules(conform_rows(candidates, spec.conformer), spec.hard_rules)


def dimension_candidates(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of one snapshot, one per key, each labelled with its first broken rule.

    Geolocation aggregates its samples per zip prefix (null prefixes form a
    single group); every other snapshot keeps the greatest raw row per key
    and lets null-key rows stand alone.
    """
    lineage = [c for c in snapshot.columns if c.startswith("_")]
    rows = snapshot.select(*spec.raw_columns, *lineage)
    if spec.conformer == "geolocation":
        typed = conform_geolocation(rows)
    else:
        typed = conform_rows(greatest_per_key(rows.select(*spec.raw_columns), spec.keys, spec.payload_columns),
                             spec.conformer)
    return tag_hard_rules(typed, spec.hard_rules)


def passing(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col(REASON).isNull()).drop(REASON)


def rejected(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col(REASON).isNotNull())


def fact_current_state(raw: DataFrame, spec: TableSpec, with_lineage: bool = False) -> DataFrame:
    """The typed table that applying every file of `raw` in arrival order leaves, in contract columns.

    With `with_lineage`, each row also keeps the arrival time and landing file it came from.
    """
    latest = latest_per_key(passing(fact_candidates(raw, spec)), spec.keys, ARRIVAL)
    return latest.select(*spec.columns, *(ARRIVAL if with_lineage else ()))


def dimension_current_state(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """The typed dimension one snapshot loads into an empty table, in contract columns."""
    return passing(dimension_candidates(snapshot, spec)).select(*spec.columns)


def unrecovered(tagged: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys of which every candidate was rejected: how often, and the reason and file of the latest one.

    Rows with a null key column can't be followed to a later file and are left out.
    """
    known = tagged.dropna(subset=list(spec.keys))
    per_key = known.groupBy(*spec.keys).agg(
        F.count(F.lit(1)).alias("rejections"), F.count_if(F.col(REASON).isNull()).alias("passed"),
        F.max(F.struct(*ARRIVAL, REASON)).alias("last"))
    return per_key.filter("passed = 0").select(
        F.lit(spec.label).alias("feed"), F.array(*[F.col(k).cast("string") for k in spec.keys]).alias("key_values"),
        "rejections", F.col("last")[REASON].alias("last_reason"), F.col("last")[SOURCE_FILE].alias("last_file"))


def typed_rows_by_window(raw: DataFrame, spec: TableSpec, window_of_file) -> DataFrame:
    """Rows of the typed table after each landing window is applied, for every window holding a file.

    A key is in the typed table once any of its candidates has passed, and it
    is never removed, so the size after window w is the number of keys whose
    first passing candidate lies in a file of a window up to w. The running
    count is taken over one row per window.
    """
    from pyspark.sql.window import Window

    window = window_of_file(F.col(SOURCE_FILE))
    first = (passing(fact_candidates(raw, spec)).groupBy(*spec.keys).agg(F.min(window).alias("window"))
             .groupBy("window").agg(F.count(F.lit(1)).alias("new_keys")))
    windows = raw.select(window.alias("window")).distinct()
    # One row per window: the running sum runs over a few hundred rows at most per feed.
    running = Window.orderBy("window").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (windows.join(first, "window", "left")
            .select(F.lit(spec.label).alias("feed"), "window",
                    F.sum(F.coalesce("new_keys", F.lit(0))).over(running).alias("typed_rows")))
