"""Connected components of a stored graph, and passes over sorted groups."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinvar.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for every id with an edge.

    ``edges`` has the columns ``id`` and ``other``.  Each round every node takes the smallest
    label among its neighbours and then the label of that label, so labels travel twice as far
    each time; a round's table is written to the shared folder.
    """
    both = stored(edges.select("id", "other").union(edges.select("other", "id")).distinct(), "edges")
    labels = stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    while True:
        heard = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("heard"))
        lower = labels.join(heard, "id").select("id", F.least("component", "heard").alias("near"), "component")
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        moved = stored(lower.join(jump, "near").select(
            "id", F.least("near", "far").alias("component"), (F.least("near", "far") < F.col("component")).alias("moved")), "labels")
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels


def sorted_groups(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys side by side, for a pass with ``whole_groups``."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, at_once: int = 20_000) -> Iterator[tuple[list[list], list[int]]]:
    """The columns of some whole groups at a time, and where each group starts, with the end.

    Groups are runs of rows with equal values in the first ``keys`` columns.
    """
    columns: list[list] = []
    for batch in batches:
        more = [column.to_pylist() for column in batch.columns]
        columns = [old + new for old, new in zip(columns, more, strict=True)] if columns else more
        starts = _starts(columns[:keys])
        if len(columns[0]) >= at_once and len(starts) > 1:
            last = starts[-1]
            yield [column[:last] for column in columns], starts
            columns = [column[last:] for column in columns]
    if columns and columns[0]:
        yield columns, [*_starts(columns[:keys]), len(columns[0])]


def _starts(keys: list[list]) -> list[int]:
    marks = list(zip(*keys, strict=True))
    return [i for i, mark in enumerate(marks) if not i or mark != marks[i - 1]]
