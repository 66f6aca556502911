"""An append-only Parquet sink where each micro-batch writes only the rows it changed."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadmill.sources import files
from leadmill.sources.schemas import parse_schema


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by `key` to colocate each key's rows in one page of one file."""
    return df.repartitionByRange(key, *df.drop(key).columns).sortWithinPartitions(key)


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned as `batch=<number>`, which any Parquet reader can open."""

    spark: SparkSession
    location: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Atomically write a batch, clustered by the first column. No-op if already written."""
        partition_dir = f"{self.location}/batch={batch_id}"
        columns = parse_schema(self.schema).names
        if not files.exists(self.spark, partition_dir):
            staging_dir = f"{self.location}/_draft-{uuid4().hex}"
            cluster_by_key(df.select(*columns), columns[0]).write.parquet(staging_dir)
            files.move(self.spark, staging_dir, partition_dir)

    def read(self) -> DataFrame:
        """Read all batches, including the `batch` partition column."""
        paths = [self.location] if files.exists(self.spark, self.location) else []
        return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(*paths)
