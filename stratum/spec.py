"""Table contracts as plain, picklable values.

A contract names a table's key, the raw columns it is built from, the hard
rules that send a row to quarantine and the checks that judge the finished
table. Contracts hold only strings and numbers, so they can be captured by a
streaming callback and shipped to executors without pickling surprises.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

SEVERITIES = ("critical", "warning")
CHECK_TYPES = ("not_null", "between", "in_set", "unique", "compound_unique", "pair_order", "row_count")


@dataclass(frozen=True)
class HardRule:
    """Reject a row with `reason` when the SQL boolean `condition` is true (null never fires)."""

    reason: str
    condition: str


@dataclass(frozen=True)
class Check:
    """One expectation about a whole table."""

    check_id: str
    check_type: str
    columns: tuple[str, ...] = ()
    severity: str = "warning"
    mostly: float = 1.0
    min_value: float | None = None
    max_value: float | None = None
    value_set: tuple[str, ...] = ()
    or_equal: bool = True
    rationale: str = ""

    def __post_init__(self) -> None:
        if self.check_type not in CHECK_TYPES:
            raise ValueError(f"unknown check type {self.check_type!r} in {self.check_id}")
        if self.severity not in SEVERITIES:
            raise ValueError(f"unknown severity {self.severity!r} in {self.check_id}")
        if not 0.0 <= self.mostly <= 1.0:
            raise ValueError(f"mostly must lie in [0, 1] in {self.check_id}")

    @property
    def column_name(self) -> str:
        return ",".join(self.columns) if self.columns else "(table-level)"

    @classmethod
    def from_dict(cls, d: dict[str, Any]) -> Check:
        d = dict(d)
        kwargs = d.pop("kwargs", {})
        cols = kwargs.get("column_list") or ([kwargs["column"]] if "column" in kwargs else [])
        if "column_A" in kwargs:
            cols = [kwargs["column_A"], kwargs["column_B"]]
        return cls(
            check_id=d["id"], check_type=d["type"], columns=tuple(cols), severity=d.get("severity", "warning"),
            mostly=float(kwargs.get("mostly", 1.0)), min_value=kwargs.get("min_value"),
            max_value=kwargs.get("max_value"), value_set=tuple(kwargs.get("value_set", ())),
            or_equal=bool(kwargs.get("or_equal", True)), rationale=d.get("rationale", ""),
        )


@dataclass(frozen=True)
class TableSpec:
    """Contract of one typed table built from one raw feed or snapshot.

    `raw_columns` are the feed's own columns in table order; `keys` is the
    natural key; `conformer` names an entry of the conformer registry;
    `columns` is the typed table's column order.
    """

    name: str
    label: str
    raw_columns: tuple[str, ...]
    keys: tuple[str, ...]
    conformer: str
    columns: tuple[str, ...]
    hard_rules: tuple[HardRule, ...] = ()
    checks: tuple[Check, ...] = ()
    raw_ddl: str = ""
    buckets: int = 16
    extra: dict[str, Any] = field(default_factory=dict)

    @property
    def payload_columns(self) -> tuple[str, ...]:
        """Raw columns that are not part of the key, in table order."""
        return tuple(c for c in self.raw_columns if c not in self.keys)

    def with_buckets(self, n: int) -> TableSpec:
        from dataclasses import replace

        return replace(self, buckets=n)


def null_rule(column: str, reason: str) -> HardRule:
    return HardRule(reason=reason, condition=f"`{column}` IS NULL")
