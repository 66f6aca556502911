"""Tables partitioned by month and bucketed by key, for partition pruning and efficient joins.

Spark only reads bucketing metadata from a catalog. Each session registers a table as external on
first use, so no shared metastore is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from hashlib import sha256
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leadmill.sources import files
from leadmill.sources.schemas import parse_schema, require_exact_schema

TARGET_BUCKET_BYTES = 512 << 20
TARGET_BUCKET_ROWS = 1_000_000
FEWEST_BUCKETS, MOST_BUCKETS = 4, 100_000

# Month key for rows with a null date.
NULL_MONTH = 0


@dataclass(frozen=True)
class BucketedTable:
    """A write-once Parquet table in `folder`, bucketed and sorted by `key` into `buckets` buckets.

    `months` lists optional partition columns. They must come last in the schema and hold
    `to_month_key` values.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: str
    buckets: int
    months: tuple[str, ...] = ()

    def write(self, df: DataFrame) -> None:
        """Write `df` without a shuffle; each task writes one file per bucket and month."""
        require_exact_schema(df, parse_schema(self.schema), self.folder)
        df.write.insertInto(self._catalogued())

    def gather(self, df: DataFrame) -> None:
        """Rebalance and write `df`, avoiding small files and splitting large buckets over tasks."""
        bucket_id = F.pmod(F.hash(self.key), F.lit(self.buckets))
        shuffle_keys = ("_bucket", *self.months)
        self.write(
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", *shuffle_keys)
            .drop("_bucket")
        )

    def read(self) -> DataFrame:
        """Read the table through the catalog so Spark knows it is bucketed by the key."""
        table_name = self._catalogued()
        if self.months:
            self.spark.catalog.recoverPartitions(table_name)
        # The session caches file sizes, which may be stale after a data erasure.
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def look_up(self, keys: Sequence[int | str]) -> DataFrame:
        """Return the rows for a small set of keys, scanning only the matching bucket files."""
        df = self.read()
        key_array = F.lit(list(keys)).cast(ArrayType(df.schema[self.key].dataType))
        bucket_ids = F.transform(
            key_array, lambda key: F.pmod(F.hash(key), F.lit(self.buckets))
        )
        suffixes = "|".join(
            f"{n:05d}" for n in self.spark.range(1).select(bucket_ids).first()[0]
        )
        # Spark only prunes buckets below a join or aggregate, but a file name filter always prunes.
        in_buckets = F.col("_metadata.file_name").rlike(rf"_({suffixes})\.")
        return df.where(in_buckets & F.col(self.key).isin(list(keys)))

    def _catalogued(self) -> str:
        folder = files.qualify_path(self.spark, self.folder)
        table_name = f"leadmill_{sha256(folder.encode()).hexdigest()[:32]}"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.months)})" if self.months else ""
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}) USING parquet {partition_clause}
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets:d} BUCKETS
            LOCATION {{folder}}""",
            folder=folder,
        )
        return table_name


def estimate_bucket_count(size_in_bytes: int, row_count: int = 0) -> int:
    """Estimate the number of buckets for a table of the given size.

    Pass `row_count` if tasks will sort entire buckets: a row that takes a few bytes in Parquet
    takes over a hundred during a sort.
    """
    num_buckets = ceil(
        max(size_in_bytes / TARGET_BUCKET_BYTES, row_count / TARGET_BUCKET_ROWS)
    )
    return min(max(num_buckets, FEWEST_BUCKETS), MOST_BUCKETS)


def to_month_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMM integer such as 201901, or to `NULL_MONTH` if it is null."""
    return F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(NULL_MONTH))


def month_overlaps_range(
    month_col: str, after: date | None, before: date | None
) -> Column:
    """Build a predicate for month keys overlapping a date range with optional, exclusive bounds."""
    start_date = after + timedelta(days=1) if after else date.min
    end_date = before - timedelta(days=1) if before else date.max
    return F.col(month_col).between(
        *(day.year * 100 + day.month for day in (start_date, end_date))
    )
