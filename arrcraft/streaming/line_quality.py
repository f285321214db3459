"""Running completeness and validity counters over a stream of lines.

A global streaming aggregation: Spark keeps the running sums in its state
store, checkpointed with the stream's progress, so a restart neither loses
nor double counts a batch. The counters use the same rules as the batch
completeness and validity reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrcraft.operators.quality import REQUIRED_LINE_FIELDS, default_validity_rules
from arrcraft.sources.sinks import publish_table

LINE_COUNTERS = ["invalid_date_ranges", "invalid_billing_intervals", "invalid_quantities", "invalid_prices",
                 "invalid_discounts"]


def line_quality_counters(lines: DataFrame) -> DataFrame:
    """One row of running counters (works on a stream or a batch)."""
    _, line_rules = default_validity_rules()
    missing: Column = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in REQUIRED_LINE_FIELDS), F.lit(0))
    return lines.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum(missing).cast("long").alias("missing_required_values"),
        *[F.sum(F.when(line_rules.rules[c], 1).otherwise(0)).cast("long").alias(c) for c in LINE_COUNTERS],
    )


def start_line_quality_stream(lines: DataFrame, output_path: str, checkpoint_path: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the counters at ``output_path`` (one row, replaced each batch)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, output_path)

    writer = (
        line_quality_counters(lines).writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
