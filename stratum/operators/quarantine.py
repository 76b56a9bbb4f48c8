"""Hard rules: label each row with the first rule it breaks, then split.

A rule's condition is any SQL boolean. A null condition does not fire. With
no rules every label is a null string. The reason is bound as a literal, so
quotes in a reason can never change the SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.spec import HardRule

REASON = "_quarantine_reason"
REJECTED_AT = "_quarantine_ts"


def first_rule_label(rules: Sequence[HardRule]) -> Column:
    """The reason of the first rule whose condition is true, else null."""
    label = F.lit(None).cast("string")
    for rule in reversed(rules):
        label = F.when(F.expr(rule.condition) == F.lit(True), F.lit(rule.reason)).otherwise(label)
    return label


def tag_hard_rules(df: DataFrame, rules: Sequence[HardRule]) -> DataFrame:
    return df.withColumn(REASON, first_rule_label(rules))


def count_by_reason(tagged: DataFrame) -> DataFrame:
    """Rows per label, the null label (no rule broken) included."""
    return tagged.groupBy(F.col(REASON).alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
