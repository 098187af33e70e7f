"""Hash partitioning of tables by household, so small batches scan only the buckets they need."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.session import task_count
from hearthbook.sources.tables import Table
from hearthbook.sources.warehouse import Batch, Warehouse

_N_BUCKETS = "household_buckets"
_LEAST_BUCKETS, _MOST_BUCKETS = 16, 4096


class HouseholdBuckets:
    """Household hash buckets. The bucket count is fixed by the cluster size at the first write."""

    def __init__(self, warehouse: Warehouse):
        default_count = min(
            max(task_count(warehouse.spark), _LEAST_BUCKETS), _MOST_BUCKETS
        )
        self._count = warehouse.mark(_N_BUCKETS) or default_count
        self._bucket = F.expr(f"int(pmod(xxhash64(household_id), {self._count}))")

    def append(self, batch: Batch, table: Table, df: DataFrame) -> None:
        """Append rows to ``table``, partitioned by household bucket."""
        batch.append(
            table, df.withColumn("bucket", self._bucket).select(*table.columns)
        )
        batch.marks[_N_BUCKETS] = self._count

    def reach(self) -> list[Column]:
        """Return bounded-size aggregates for pruning in ``read``: buckets and household range."""
        return [
            F.collect_set(self._bucket).alias("buckets"),
            F.array(F.min("household_id"), F.max("household_id")).alias("households"),
        ]

    def read(self, batch: Batch, table: Table, pruning_stats: Mapping) -> DataFrame:
        """Read the rows within the buckets and household ID range in ``pruning_stats``.

        The result may include other households that share those buckets.
        """
        in_range = F.col("household_id").between(*pruning_stats["households"])
        return batch.read_folders(table, pruning_stats["buckets"]).filter(in_range)
