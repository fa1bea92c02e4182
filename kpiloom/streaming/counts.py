"""Incremental counters over export files as they land.

Each export batch lands as Parquet files in a landing folder.  A Structured
Streaming query reads the folder, counts every record id once however far
apart its copies arrive, and adds a late row to its own (event-time) period.

State
    ``dropDuplicates(id)`` keeps every id seen, so a copy arriving months
    later is still recognised; the aggregation keeps one running count per
    ``(owner, period)``.  No watermark is used because exactness is required
    for arbitrarily late copies; on a cluster the state store should be the
    RocksDB provider so that state lives on local disk and in checkpoints
    rather than in executor memory.

Sink
    The aggregation runs in ``update`` mode: each micro-batch emits the full
    current count of every key it touched.  ``foreachBatch`` appends those
    rows, tagged with the batch id, to an update log; the result table is
    "latest batch per key".  Replaying a batch after a failure appends the
    same rows again, which changes nothing, so a restart from the checkpoint
    neither loses nor double counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import RESPONSE_TAG, SELF, eq, ne
from kpiloom.sources.tables import SCHEMAS


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landing_stream(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of export files of ``table`` landing in ``landing_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def counted_stream(rows: DataFrame, id_col: str, keys: Sequence[Column], count_as: str,
                   condition: Column | None = None) -> DataFrame:
    """Running count of distinct ids per key (streaming ``update`` output)."""
    if condition is not None:
        rows = rows.filter(condition)
    return (rows.dropDuplicates([id_col])
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as)))


def _log_writer(log_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(log_dir)
    return write


def start_counter(counts: DataFrame, checkpoint_dir: str, log_dir: str, available_now: bool = True,
                  name: str | None = None) -> StreamingQuery:
    """Start the counter; with ``available_now`` it stops once the landed files are processed.

    The ids seen so far are kept in RocksDB, on disk, as they are too many for an executor's memory.
    """
    counts.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_log_writer(log_dir)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, log_dir: str, keys: Sequence[str], count_col: str) -> DataFrame:
    """The result table: for every key, its count from the latest batch that touched it."""
    log = spark.read.parquet(log_dir)
    return log.groupBy(*keys).agg(F.max_by(count_col, "batch_id").alias(count_col))


# --------------------------------------------------------------------------- the two counters

def distribution_counter(stream: DataFrame) -> DataFrame:
    """Distinct distributions per sender and calendar day of creation."""
    rows = stream.filter(F.col("sender_id").isNotNull() & F.col("created_at").isNotNull())
    return counted_stream(rows, "distribution_id",
                          [F.col("sender_id"), cal.day_of("created_at").alias("day")], "distributions")


def own_matching_counter(stream: DataFrame) -> DataFrame:
    """Distinct own-route matchings per matcher and week slot of the request."""
    rows = stream.filter(F.col("matcher_id").isNotNull() & F.col("requested_at").isNotNull())
    cond = eq("ownership", SELF) & ne("reason", RESPONSE_TAG)
    return counted_stream(rows, "matching_id",
                          [F.col("matcher_id").alias("staff_id"), cal.slot_start("requested_at").alias("week_start")],
                          "own_matchings", cond)


def run_distribution_counts(spark: SparkSession, landing_dir: str, checkpoint_dir: str, log_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Process every landed distribution file and return the current per-day counts."""
    query = start_counter(distribution_counter(landing_stream(spark, landing_dir, "distributions",
                                                              files_per_batch)),
                          checkpoint_dir, log_dir)
    query.awaitTermination()
    return current_counts(spark, log_dir, ["sender_id", "day"], "distributions")


def run_own_matching_counts(spark: SparkSession, landing_dir: str, checkpoint_dir: str, log_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Process every landed matching file and return the current per-week counts."""
    query = start_counter(own_matching_counter(landing_stream(spark, landing_dir, "matchings", files_per_batch)),
                          checkpoint_dir, log_dir)
    query.awaitTermination()
    counts = current_counts(spark, log_dir, ["staff_id", "week_start"], "own_matchings")
    return counts.select("staff_id", "week_start", cal.slot_label("week_start").alias("week_label"),
                         "own_matchings")
