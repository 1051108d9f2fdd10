"""File-based streaming sources and helpers for running queries on them."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nextshelf.functions.draws import bucket
from nextshelf.limits import Limits, count_chunks
from nextshelf.session import session_conf, shuffle_partitions
from nextshelf.sources.storage import Location, materialize, scratch_scope
from nextshelf.sources.tables import SHELF_EVENTS_SCHEMA, read_table
from nextshelf.sources.versioned import KeyedTable

REPLAY_BATCHES = 3
# Late events are never dropped, so state never expires. RocksDB keeps it off the JVM heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source directory. Files must be fully written when they appear.

    Attributes:
        folder: input directory, scanned recursively.
        files_per_batch: maximum number of files per micro-batch.
        state_partitions: fixed on a job's first run; defaults to the session's shuffle partitions.
        interval: trigger interval, e.g. ``"5 minutes"``; by default a job stops once caught up.
    """

    folder: str
    files_per_batch: int = 1_000
    state_partitions: int | None = None
    interval: str | None = None

    def events(self, spark: SparkSession) -> DataFrame:
        """Read the feed's Parquet files as a stream of shelf events."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        return (
            spark.readStream.schema(SHELF_EVENTS_SCHEMA)
            .options(**options)
            .parquet(str(self.folder))
        )

    def table(
        self, table_dir: Location, schema: str, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a keyed table for a job on this feed, with one bucket per state partition."""
        num_buckets = self.state_partitions or shuffle_partitions(table_dir.spark)
        return KeyedTable(table_dir, schema, keys, num_buckets)

    def run(self, writer: DataStreamWriter, run_dir: Location) -> None:
        """Run a streaming query, checkpointed in ``run_dir``, until it catches up or is stopped."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", (run_dir / "checkpoint").path
        ).trigger(**trigger)
        num_partitions = self.state_partitions or shuffle_partitions(run_dir.spark)
        conf = {**STATE_STORE_CONF, "spark.sql.shuffle.partitions": num_partitions}
        # A streaming query copies the session configuration at startup.
        with session_conf(run_dir.spark, conf):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_change(
        self,
        stream_df: DataFrame,
        run_dir: Location,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``batch_fn`` with each micro-batch's new or updated rows and its 1-based version.

        After a restart, the last batch may be replayed with the same version. For exactly-once
        results, ``batch_fn`` must read its tables as of ``version - 1`` and write ``version``.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(run_dir.spark):
                batch_fn(materialize(batch_df, run_dir.spark), batch_id + 1)

        self.run(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            run_dir,
        )


def replay_events(data_dir: str, run_dir: Location) -> Feed:
    """Create a feed in ``run_dir`` that replays the stored events in batches by arrival time."""
    spark = run_dir.spark
    replay_dir = run_dir / "replay"
    events = read_table(spark, data_dir, "shelf_events")
    arrival_ts = F.unix_micros("received_at")
    num_events, min_ts, max_ts = events.agg(
        F.count("*"), F.min(arrival_ts), F.max(arrival_ts)
    ).first()
    rows_per_task = Limits.of(spark).task_rows
    files_per_batch = count_chunks(num_events, REPLAY_BATCHES * rows_per_task)
    if not replay_dir.exists():
        time_span = (max_ts - min_ts + 1) if num_events else 1
        batch_id = F.floor((arrival_ts - F.lit(min_ts)) / time_span * REPLAY_BATCHES)
        file_no = (
            batch_id * files_per_batch + bucket(files_per_batch, "event_id")
        ).cast("int")
        with replay_dir.publishing() as staging:
            bucketed = events.withColumn("file_no", file_no)
            repartitioned = bucketed.repartitionById(
                REPLAY_BATCHES * files_per_batch, "file_no"
            )
            repartitioned.write.parquet(staging.path, partitionBy="file_no")
            _set_sequential_mtimes(staging)
    state_partitions = max(
        spark.sparkContext.defaultParallelism,
        count_chunks(num_events, 20 * rows_per_task),
    )
    return Feed(replay_dir.path, files_per_batch, state_partitions)


def _set_sequential_mtimes(replay_dir: Location) -> None:
    """Set modification times in ``file_no`` order, since the file source reads oldest files first."""
    partitions = sorted(
        replay_dir.names(), key=lambda name: int(name.removeprefix("file_no="))
    )
    base_mtime = time.time() - len(partitions)
    for offset, partition in enumerate(partitions):
        for file_name in (replay_dir / partition).names():
            (replay_dir / partition / file_name).set_modified(base_mtime + offset)
