"""Skew-resistant running totals, ranks and previous-row lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.operators.skew import estimate_key_skew
from hearthbook.session import task_count
from hearthbook.sources.scratch import materialize

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """A sum or maximum of a SQL expression over a group's preceding rows, or all its rows."""

    function: str
    value: str
    whole_group: bool = False

    def over(self, value: str, keys: Sequence[str], order_by: Order) -> Column:
        """Return this aggregate of ``value`` as a window expression."""
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        window = Window.partitionBy(*keys).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        result = F.expr(f"{self.function}({value})").over(frame)
        return F.coalesce(result, F.lit(0)) if self.function == "sum" else result

    def complete(self, local_col: str, cross_slice_col: str) -> Column:
        """Combine the aggregate within a slice with the aggregate over the per-slice totals."""
        if self.whole_group:
            return F.col(cross_slice_col)
        if self.function == "sum":
            return F.col(local_col) + F.col(cross_slice_col)
        return F.greatest(local_col, cross_slice_col)


AggregateStep = Mapping[str, RunningAggregate]


def sum_before(value: str) -> RunningAggregate:
    """Define a sum over the group's preceding rows, or 0 if there are none."""
    return RunningAggregate("sum", value)


def max_before(value: str) -> RunningAggregate:
    """Define a maximum over the group's preceding rows, or null if there are none.

    Applied to a struct that starts with the ordering columns, this gives the previous row.
    """
    return RunningAggregate("max", value)


def group_sum(value: str) -> RunningAggregate:
    """Define a sum over the whole group."""
    return RunningAggregate("sum", value, whole_group=True)


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Order, *steps: AggregateStep
) -> DataFrame:
    """Add running aggregates per group of ``keys``, splitting large groups across tasks.

    ``order_by`` must have no ties within a group. Each step maps new column names to
    aggregates and may reference columns from earlier steps. Non-skewed groups use a
    window. A group with more than one task's share of the rows, or the whole table
    if there are no keys, is range-partitioned into slices that are aggregated in
    parallel and then combined with the totals of the preceding slices.
    """
    if not keys:
        return _scan_by_slices(df, keys, order_by, steps)
    skew_factor = estimate_key_skew(df, keys)
    if skew_factor is None:
        return _scan_by_window(df, keys, order_by, steps)
    non_skewed = _scan_by_window(df.filter(skew_factor == 1), keys, order_by, steps)
    return non_skewed.unionByName(
        _scan_by_slices(df.filter(skew_factor > 1), keys, order_by, steps)
    )


def number_rows(
    df: DataFrame, output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Materialise sorted rows and number them consecutively from ``start``.

    Returns the numbered rows and the row count. Each partition is numbered
    independently, and only one summary row per partition is collected to the driver.
    """
    materialized = materialize(
        df.withColumns(
            {
                "_task": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        materialized.groupBy("_task").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_task"] + 1 if partition_stats else 1)
    n_rows = 0
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = start + n_rows - first_id
        n_rows += size
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_task")]
    return (
        materialized.withColumn(output_col, F.col(output_col) + offset).drop("_task"),
        n_rows,
    )


def ascending_ids(start: int, max_rows: int) -> Column:
    """Generate monotonically increasing IDs from ``start`` for at most ``max_rows`` sorted rows.

    The IDs may have gaps, which avoids having to count the rows.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return (
        start + F.spark_partition_id().cast("bigint") * min(max_rows, 2**33) + row_index
    )


def _scan_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Order, steps: Sequence[AggregateStep]
) -> DataFrame:
    for step in steps:
        window_exprs = {
            name: agg.over(agg.value, keys, order_by) for name, agg in step.items()
        }
        df = df.withColumns(window_exprs)
    return df


def _scan_by_slices(
    df: DataFrame, keys: Sequence[str], order_by: Order, steps: Sequence[AggregateStep]
) -> DataFrame:
    # Range boundaries are sampled, so materialise the slices to keep them stable across reads.
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *keys, *order_by)
    group_key = F.struct(*keys) if keys else F.lit(0)
    sliced = materialize(
        partitioned.withColumns({"_slice": F.spark_partition_id(), "_group": group_key})
    )
    slice_keys = ["_slice", "_group"]
    for step in steps:
        slice_totals = sliced.groupBy(*slice_keys).agg(
            *(
                F.expr(f"{agg.function}({agg.value})").alias(name)
                for name, agg in step.items()
            )
        )
        cross_slice_aggs = slice_totals.select(
            *slice_keys,
            *(
                agg.over(name, ["_group"], ["_slice"]).alias(f"_{name}")
                for name, agg in step.items()
            ),
        )
        local_aggs = _scan_by_window(sliced, slice_keys, order_by, [step])
        dtypes = dict(local_aggs.dtypes)
        final_exprs = {
            name: agg.complete(name, f"_{name}").cast(dtypes[name])
            for name, agg in step.items()
        }
        sliced = (
            local_aggs.join(cross_slice_aggs, slice_keys)
            .withColumns(final_exprs)
            .select(*local_aggs.columns)
        )
    return sliced.drop(*slice_keys)
