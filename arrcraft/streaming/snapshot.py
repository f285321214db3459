"""The certified snapshot maintained from a stream of subscription lines.

Subscriptions and products are static; lines arrive in any order and batching.
Each batch is an ordinary Spark job: its lines are valued, expanded into the
month-ends they are active on, and added to the sums behind the published
snapshot. Only the ``snapshot_date`` partitions with a changed row are written
anew, so late or backdated lines restate past months.

The table's version names the last batch it holds. A batch that is replayed
after a stop is therefore added once, whether the stop came before or after it
was published, and no sums are kept in the memory of executors.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.operators import arr
from arrcraft.plans.incremental import apply_signed_lines
from arrcraft.schemas import SUBSCRIPTION_LINES
from arrcraft.sources import tables


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscription lines as a stream of the table's files, whether the table
    is one file or a folder of part files."""
    reader = spark.readStream.schema(SUBSCRIPTION_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a file as well as a folder.
    return reader.parquet(f"{source_dir.rstrip('/')}/subscription_lines[.]parquet")


def add_batch(lines: DataFrame, number: int, stream: str, subscriptions: DataFrame, products: DataFrame, path: str,
              cfg: ArrConfig = DEFAULT_CONFIG) -> None:
    """Add one batch of lines to the snapshot at ``path``, unless the table
    already holds it. Batches of one ``stream`` are numbered upwards."""
    spark, before = lines.sparkSession, tables.version(lines.sparkSession, path)
    if number <= before.applied.get(stream, -1):
        return
    valued = arr.arr_lines(lines, subscriptions, products, cfg).withColumn("copies", F.lit(1).cast("long"))
    spread = arr.spread_lines(valued, lines.count(), write=True)
    apply_signed_lines(spark, spread, path, before, cfg, applied={stream: number})


def start_snapshot_stream(lines: DataFrame, subscriptions: DataFrame, products: DataFrame, output_path: str,
                          checkpoint_path: str, cfg: ArrConfig = DEFAULT_CONFIG,
                          available_now: bool = True) -> StreamingQuery:
    """Start maintaining the snapshot at ``output_path`` from the line stream.
    ``checkpoint_path`` holds the stream's progress. With ``available_now`` the
    query stops once every available line is processed."""
    started: Future[StreamingQuery] = Future()

    def apply_batch(batch: DataFrame, number: int) -> None:
        # The query's id stays the same when it restarts from its checkpoint.
        add_batch(batch, number, started.result().id, subscriptions, products, output_path, cfg)

    writer = lines.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    started.set_result(writer.start())
    return started.result()
