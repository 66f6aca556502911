"""Read a landing directory as a stream and run it with an available-now or interval trigger."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from leadmill.session import SPARK_CONF
from leadmill.sources import files
from leadmill.sources.csv_records import read_records
from leadmill.sources.dumps import CRM_DIALECT
from leadmill.sources.schemas import DUMP_SCHEMAS, parse_schema

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_STORE_CONF = {
    name: value for name, value in SPARK_CONF.items() if ".stateStore." in name
}


@dataclass(frozen=True)
class Landing:
    """A directory where dump files arrive under `<name>.parquet/` or `<name>.csv/`.

    Each micro-batch reads at most `files_per_batch` files per dump. If `every` is set to a trigger
    interval such as '5 minutes', the job keeps polling; otherwise it stops after processing the
    available files. `state_partitions` sets the number of state store partitions for a new stream
    and defaults to the session's shuffle partition count.
    """

    landing_dir: str
    files_per_batch: int = 1000
    every: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, dump: str) -> DataFrame:
        """Stream a dump with its declared schema, skipping the rows in `damaged_arrivals`."""
        # By default, Spark ignores files more than a week older than the newest one.
        source_options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": "36500d",
        }
        return self._read(spark, spark.readStream.options(**source_options), dump)

    def read_present(self, spark: SparkSession, dump: str) -> DataFrame:
        """Read the currently available files of a dump as a batch DataFrame."""
        return self._read(spark, spark.read, dump)

    def _read(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader, dump: str
    ) -> DataFrame:
        schema = parse_schema(DUMP_SCHEMAS[dump])
        reader = reader.options(recursiveFileLookup=True)
        csv_path = f"{self.landing_dir}/{dump}.csv"
        if not files.exists(spark, csv_path):
            return reader.schema(schema).parquet(f"{self.landing_dir}/{dump}.parquet")
        string_schema = ", ".join(
            f"{column} string" for column in (*schema.names, "damage")
        )
        reader = reader.options(
            **CRM_DIALECT.options(), columnNameOfCorruptRecord="damage"
        )
        valid_df = reader.schema(string_schema).csv(csv_path).where("damage IS NULL")
        return valid_df.select(*CRM_DIALECT.typed(schema))

    def run_batches(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint_dir: str,
        output_mode: str = "append",
    ) -> None:
        """Run a stream through `process_batch`. The last batch may be replayed after a restart."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with files.scratch_scope():
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_with_cleanup
        )
        self.run(stream_df.sparkSession, writer, checkpoint_dir)

    def run_updates(
        self,
        agg_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint_dir: str,
    ) -> None:
        """Run a streaming aggregation in update mode, passing updated rows to `process_batch`."""

        def process_materialized(updates_df: DataFrame, batch_id: int) -> None:
            # State is committed only if all rows are read, and the batch's session has AQE off.
            process_batch(files.materialize(updates_df, agg_df.sparkSession), batch_id)

        self.run_batches(
            agg_df, process_materialized, checkpoint_dir, output_mode="update"
        )

    def run(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
    ) -> None:
        """Start or resume a query with on-disk state and await it. Raises if a batch fails."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A query copies the session config on start, so the overrides can be reverted afterwards.
        saved_conf = {
            key: spark.conf.get(key, None)
            for key in (*STATE_STORE_CONF, SHUFFLE_PARTITIONS_KEY)
        }
        defaults = {
            key: value
            for key, value in STATE_STORE_CONF.items()
            if saved_conf[key] is None
        }
        num_partitions = self.state_partitions or saved_conf[SHUFFLE_PARTITIONS_KEY]
        _configure(spark, defaults | {SHUFFLE_PARTITIONS_KEY: num_partitions})
        try:
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )
        finally:
            _configure(spark, saved_conf)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def damaged_arrivals(
    spark: SparkSession, landing_dir: str, dump: str = "activity"
) -> DataFrame:
    """Return the malformed CSV records that streams skip for having the wrong number of fields.

    Corrected records can be redelivered in a new file.
    """
    return read_records(
        spark, f"{landing_dir}/{dump}.csv", CRM_DIALECT.encoding
    ).rejected


def count_committed_batches(spark: SparkSession, checkpoint_dir: str) -> int | None:
    """Return the number of committed batches, or None if the stream stopped mid-batch."""

    def count_logged_batches(log_name: str) -> int:
        log_dir = f"{checkpoint_dir}/{log_name}"
        file_names = (
            files.list_names(spark, log_dir) if files.exists(spark, log_dir) else ()
        )
        return max((int(name) + 1 for name in file_names if name.isdigit()), default=0)

    num_committed = count_logged_batches("commits")
    return num_committed if num_committed == count_logged_batches("offsets") else None


def is_state_readable(spark: SparkSession, checkpoint_dir: str) -> bool:
    """Return whether `read_join_state` can read this checkpoint.

    Spark's state reader cannot find paths that need URI escaping.
    """
    path = files.qualify_path(spark, checkpoint_dir)
    return quote(path, safe="/:@=+,") == path


def read_join_state(spark: SparkSession, checkpoint_dir: str, side: str) -> DataFrame:
    """Read the left or right side's state of a stream's only join, as of the last batch."""
    operators_df = spark.read.load(checkpoint_dir, "state-metadata")
    join_op = operators_df.where("operatorName = 'symmetricHashJoin'").first()
    state_df = spark.read.load(
        checkpoint_dir, "statestore", operatorId=join_op.operatorId, joinSide=side
    )
    return state_df.select("value.*")


def _configure(spark: SparkSession, conf: dict[str, str | int | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
