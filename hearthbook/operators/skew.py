"""Utilities for handling data skew, where one key or file holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.session import task_count
from hearthbook.sources.scratch import materialize

TILE_ROWS = 1000
_BUCKETS_PER_SHARE = 16
_MAX_SHARES = 8192


def spread(df: DataFrame, by: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, by)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def estimate_key_skew(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's skew factor, or None if no key is skewed.

    The factor is an upper bound on the key's row count, as a multiple of the average
    rows per task. Counting a fixed number of hash buckets instead of individual keys
    keeps the shuffle and the collected counts small regardless of key cardinality.
    """
    n_tasks = min(task_count(df.sparkSession), _MAX_SHARES)
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {n_tasks * _BUCKETS_PER_SHARE})"
    bucket_sizes = dict(df.groupBy(F.expr(bucket_expr)).count().collect())
    rows_per_task = sum(bucket_sizes.values()) / n_tasks
    map_entries = [
        f"{bucket_id}L, {math.ceil(size / rows_per_task)}"
        for bucket_id, size in sorted(bucket_sizes.items())
        if size > rows_per_task
    ]
    return (
        F.expr(f"coalesce(map({', '.join(map_entries)})[{bucket_expr}], 1)")
        if map_entries
        else None
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, an aggregate of it with at most a few rows per key.

    Aggregating and joining back is a skew-resistant alternative to a window over ``keys``:
    partial aggregation shrinks a hot key before the shuffle, and adaptive query execution
    (AQE) splits the skewed join partition. Spark only splits joins that shuffle both sides,
    and it would not shuffle a lookup table already grouped by ``keys``. Adding their hash
    to the join keys forces that shuffle and gives the sort a cheap leading column.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"Both sides must have the same types for {', '.join(keys)}.")
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Run a salted left ``lookup_join`` for rows that may be identical except for column ``by``.

    Near-duplicate rows compress so well that AQE, which measures partitions in bytes,
    can miss the skew. Skewed keys are therefore detected by row count and salted.
    """
    skew_factor = estimate_key_skew(df, keys)
    if skew_factor is None:
        return lookup_join(df, lookup_df, keys)
    # Use several salts per required task, because some will hash to the same partition.
    n_salts = F.when(skew_factor > 1, 4 * skew_factor).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(by), n_salts))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tile_rows: int = TILE_ROWS,
    count_left: bool = False,
) -> DataFrame:
    """Run an inner or left many-to-many join, distributing skewed keys across tasks.

    AQE only considers input sizes and never splits the right side of a left join.
    Here a key is skewed if it has more than ``tile_rows`` rows on the right, or on both
    sides combined when ``count_left`` is set. Each skewed key is salted on both sides to
    form a grid of independently joined tiles. The result is identical to a plain join.
    """
    keys = list(keys)
    key_rows = right.selectExpr(*keys, "1 AS _is_right")
    if count_left:
        key_rows = key_rows.union(left.selectExpr(*keys, "0"))
    skewed_keys = (
        key_rows.dropna()
        .groupBy(*keys)
        .agg(F.expr("sum(_is_right) AS _n_right"), F.expr("count(*) AS _n"))
        .filter(f"_n > {tile_rows} AND _n_right > 0")
        .drop("_n")
    )
    if skewed_keys.isEmpty():
        return left.join(right, keys, how)

    skewed_keys = materialize(skewed_keys)
    non_skewed_result = left.join(skewed_keys, keys, "anti").join(
        right.join(skewed_keys, keys, "anti"), keys, how
    )

    n_tasks = task_count(left.sparkSession)
    grid_sizes = materialize(
        left.join(skewed_keys, keys)
        .groupBy(*keys)
        .agg(
            F.expr(f"least(ceil(count(*) / {tile_rows}), {n_tasks}) AS _n_lines"),
            F.expr(
                f"least(ceil(max(_n_right) / {tile_rows}), {n_tasks}) AS _n_columns"
            ),
        )
    )

    def assign_tiles(side: DataFrame, salt_dim: str, replica_dim: str) -> DataFrame:
        return (
            side.join(grid_sizes, keys)
            .withColumn(
                f"_{salt_dim}", F.pmod(F.xxhash64(*side.columns), f"_n_{salt_dim}s")
            )
            .withColumn(
                f"_{replica_dim}",
                F.expr(f"explode(sequence(0L, _n_{replica_dim}s - 1))"),
            )
            .select(*side.columns, "_line", "_column")
            .repartition(4 * n_tasks, *keys, "_line", "_column")
        )

    skewed_result = assign_tiles(left, "line", "column").join(
        assign_tiles(right, "column", "line"), [*keys, "_line", "_column"]
    )
    return non_skewed_result.unionByName(skewed_result.drop("_line", "_column"))
