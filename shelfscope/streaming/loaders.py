"""Structured Streaming loaders for survey export files and app actions.

Both read Parquet files as they land in a folder (or its sub-folders) and load every micro-batch with
``foreachBatch``. Exactly-once loading rests on two things: the stream's checkpoint records
which files each batch covered, and each batch's write skips keys already in the sink, so a
batch replayed after a failure (written but not yet committed in the checkpoint) adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfscope.operators import cleaning
from shelfscope.operators.tables import interaction_rows, label_actions, rating_rows
from shelfscope.session import broadcast_if_small
from shelfscope.sources.tables import append_new, table_exists

#: Compressed size of the export files that one batch takes.
BATCH_BYTES = 256 << 20


def start_survey_export_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream export files (one whole export per file) into the long field table at ``sink``.

    A batch takes as many waiting files as ``BATCH_BYTES`` hold, so a backlog of small files loads in few batches, or
    ``files_per_batch`` where that is given. Banner and header lines are resolved within each batch, since a file carries its own header.
    Lines already present in the sink are skipped, so a batch replayed after a stop completes its files.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    lines = spark.readStream.schema(schema).option(*limit).option("recursiveFileLookup", "true").parquet(source)

    def load(batch: DataFrame, batch_id: int) -> None:
        pending = cleaning.lines_to_load(batch, spark.read.parquet(sink)) if table_exists(spark, sink) else batch
        cleaning.long_fields(pending).write.mode("append").parquet(sink)

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


LOADED_ACTIONS = "loaded_actions"


def start_app_action_stream(
    spark: SparkSession,
    source: str,
    brands: DataFrame,
    sink_root: str,
    checkpoint: str,
    schema: T.StructType,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream app actions, in arrival order, into the interaction log, the ratings and a record of
    every loaded action under ``sink_root``.

    Resends (same action_id, later arrival) are dropped by streaming state that keeps every action_id,
    so an action loads however late it arrives. ``build_session`` keeps such state on disk.
    """
    known = broadcast_if_small(brands.groupBy("name").agg(F.min("brand_id").alias("known_id")), 1_000_000)
    actions = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
        .parquet(source)
    )
    first = actions.dropDuplicates(["action_id"])

    def load(batch: DataFrame, batch_id: int) -> None:
        classified = label_actions(batch.join(known, F.col("brand_name") == F.col("name"), "left")).persist()
        append_new(interaction_rows(classified), f"{sink_root}/user_interactions.parquet", "interaction_id")
        append_new(rating_rows(classified), f"{sink_root}/outlet_ratings.parquet", "rating_id")
        append_new(classified, f"{sink_root}/{LOADED_ACTIONS}.parquet", "action_id")
        classified.unpersist()

    writer = first.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
