"""Running products within groups of sorted rows, however large a group is.

Any associative product will do: sums, or maps that are applied one after the other.
Rows are sorted over all tasks. Each task multiplies its own rows and takes over, for the
group that began in an earlier task, the product that was reached there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stratum.session import storage_root

State = tuple[int, np.ndarray]


def _scan(batches: Iterator[pa.RecordBatch], group: str, elements, product, last: State | None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, State]]:
    """Each batch with its running products, and the group and product at its end."""
    for batch in (b for b in batches if b.num_rows):
        groups = batch.column(group).to_numpy()
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        sizes = np.diff(np.append(starts, len(groups)))
        place = np.arange(len(groups)) - np.repeat(starts, sizes)
        items, reach = elements(batch), 1
        while len(later := np.flatnonzero(place >= reach)):
            items[later] = product(items[later - reach], items[later])
            reach *= 2
        if last is not None and last[0] == groups[0]:
            items[:sizes[0]] = product(last[1][None], items[:sizes[0]])
        last = int(groups[-1]), items[-1].copy()
        yield batch, items, last


def running_products(spark: SparkSession, rows: DataFrame, group: str, order: Sequence[str],
                     elements: Callable[[pa.RecordBatch], np.ndarray], product: Callable[[np.ndarray, np.ndarray], np.ndarray],
                     names: Sequence[str]) -> DataFrame:
    """`rows` with the columns `names`: the product of the group's elements in the given order, up to each row.

    `group` is a long column without nulls. `elements` turns a batch into a matrix of longs, one row for each
    of its own, and `product` combines two such matrices row by row. The driver gets one row per task.
    """
    storage_root(spark)
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).checkpoint()

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch, _, last in _scan(batches, group, elements, product, None):
            first = batch.column(group)[0].as_py() if first is None else first
        if last is not None:
            yield pa.RecordBatch.from_pylist([{"task": TaskContext.get().partitionId(), "first": first, "last": last[0], "total": last[1].tolist()}])

    begun, state = {}, None
    for task in sorted(placed.mapInArrow(totals, "task bigint, first bigint, last bigint, total array<bigint>").collect()):
        total = np.array(task.total, np.int64)
        if state is not None and state[0] == task.first:
            begun[task.task] = state
            if task.last == task.first:
                total = product(state[1][None], total[None])[0]
        state = task.last, total

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, items, _ in _scan(batches, group, elements, product, begun.get(TaskContext.get().partitionId())):
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(column) for column in items.T)], [*batch.schema.names, *names])

    added = ", ".join(f"{name} bigint" for name in names)
    return placed.mapInArrow(multiply, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in placed.schema)}, {added}")
