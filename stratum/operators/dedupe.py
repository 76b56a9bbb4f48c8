"""Keep one row per key.

Both operators are aggregations over `max(struct(...))` rather than a
`row_number()` window: the aggregation combines rows on the map side before
the shuffle, so a key that holds a third of all rows costs one partial
aggregate per task instead of one giant sorted partition. Struct ordering
compares field by field with nulls lowest, and the whole row is in the
struct, so the winner is the same under any partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stratum.functions.parse import text

_ROW = "__row"
_SOLO = "__solo"


def _keep_one(df: DataFrame, group: Sequence[str], order: Sequence[str], as_text: bool) -> DataFrame:
    """Per group, the row with the greatest `order` columns, then the greatest other ones.

    Each column is carried once and serves both as value and for comparison. Only one that has to be
    compared as text, but isn't text, comes along in both forms.
    """
    rest = [c for c in order if c not in group] + [c for c in df.columns if c not in group and c not in order]
    texts = [c for c in rest if as_text and c in order and not isinstance(df.schema[c].dataType, StringType)]
    fields = [text(c).alias(f"__text_{c}") if c in texts else F.col(c) for c in rest]
    out = df.groupBy(*group).agg(F.max(F.struct(*fields, *texts)).alias(_ROW))
    return out.select(*[F.col(c) if c in group else F.col(_ROW)[c].alias(c) for c in df.columns])


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def greatest_per_key(df: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by `payload` columns compared as text, nulls lowest.

    Rows with a null key column are not grouped: each gets a group of its own
    (a per-row id), so every one of them reaches the hard rules (and
    quarantine) on its own, and the input is read once.
    """
    solo = F.when(any_null(keys), F.monotonically_increasing_id())
    marked = df.withColumn(_SOLO, solo)
    best = _keep_one(marked, list(keys) + [_SOLO], list(payload), as_text=True)
    return best.drop(_SOLO)


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by the `sequence` columns (e.g. arrival time, then file)."""
    return _keep_one(df, list(keys), list(sequence), as_text=False)
