"""Gapless numbers within groups, without a task that holds a group."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from songlake.session import checkpoint_root


def number_rows(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add column ``name``: 0, 1, 2 ... within each value of ``group``, a column of small
    integers (0 to some hundred).

    The rows are checkpointed, which fixes their partitions. One pass counts each group by
    partition, and a second one numbers on from the counts of earlier partitions.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    counts = rows.groupBy(F.spark_partition_id().alias("part"), group).count().orderBy("part").collect()
    begun: dict[int, int] = defaultdict(int)
    first: dict[int, dict[int, int]] = defaultdict(dict)
    for part, value, count in counts:
        first[part][value] = begun[value]
        begun[value] += count
    shared = rows.sparkSession.sparkContext.broadcast(dict(first))
    at, names = rows.columns.index(group), [*rows.columns, name]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = dict(shared.value.get(TaskContext.get().partitionId(), {}))
        for batch in batches:
            values = batch.column(at).to_numpy()
            numbers = np.empty(len(values), np.int64)
            for value in np.unique(values):
                own = values == value
                numbers[own] = following[value] + np.arange(own.sum())
                following[value] += int(own.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers)], names)

    return rows.mapInArrow(number, StructType([*rows.schema, StructField(name, LongType())]))
