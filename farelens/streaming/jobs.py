"""Structured Streaming jobs: keep itinerary and engagement tables up to date as files arrive.

Every job reads newly arrived files of a folder with a declared schema, so no inference pass
runs per batch, and keeps its progress and state in a checkpoint folder. A stopped job
started again with the same checkpoint resumes after the last committed batch: no row is
lost and none is written twice.

* Row-level jobs (segmenting, merging posts with profiles) append to a Parquet file sink,
  whose commit log makes each batch's output visible exactly once.
* Aggregating jobs keep per-key running sums and counts in the state store. Late rows
  count however late they are, so there is no watermark; the state holds one entry per key
  (a date or an airport pair), which is bounded by the calendar and the route network, not
  by the number of rows. Each batch writes the full, small result as a new version, so readers
  never meet a half-written table and a replayed batch is harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelens.operators import engagement, fares, itineraries, joins
from farelens.schemas import POSTS, RAW
from farelens.sources.versions import complete_versions, write_version


def read_arriving(spark: SparkSession, source_dir: str, schema: StructType, *,
                  files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir``, read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _publish_result(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, path, batch_id, uuid.uuid4().hex)
    return write


def append_rows(rows: DataFrame, out_dir: str, checkpoint_dir: str, *,
                available_now: bool = True) -> StreamingQuery:
    """Append a row-level stream to a Parquet table with exactly-once file commits."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def keep_aggregate(result: DataFrame, out_dir: str, checkpoint_dir: str, *,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the full result of a streaming aggregation as Parquet, a new version per batch.

    ``read_result`` gives the latest complete version; older ones stay until their owner removes them."""
    writer = (result.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_publish_result(out_dir)))
    return _run(writer, available_now)


def segment_itineraries_stream(spark: SparkSession, source_dir: str, out_dir: str,
                               checkpoint_dir: str, **kw) -> StreamingQuery:
    """Segment arriving raw itinerary files and append them to the segmented table."""
    raw = read_arriving(spark, source_dir, RAW, files_per_batch=kw.pop("files_per_batch", None))
    return append_rows(itineraries.segment_itineraries(raw), out_dir, checkpoint_dir, **kw)


def fare_by_flight_date_stream(spark: SparkSession, source_dir: str, out_dir: str,
                               checkpoint_dir: str, **kw) -> StreamingQuery:
    """Keep the daily mean total fare by flight date over all arrived itinerary rows."""
    raw = read_arriving(spark, source_dir, RAW, files_per_batch=kw.pop("files_per_batch", None))
    return keep_aggregate(fares.fare_by_flight_date(raw), out_dir, checkpoint_dir, **kw)


def flights_by_route_stream(spark: SparkSession, source_dir: str, out_dir: str,
                            checkpoint_dir: str, **kw) -> StreamingQuery:
    """Keep row counts per directed airport pair over all arrived itinerary rows."""
    raw = read_arriving(spark, source_dir, RAW, files_per_batch=kw.pop("files_per_batch", None))
    return keep_aggregate(fares.flights_by_route(raw), out_dir, checkpoint_dir, **kw)


def engagement_by_date_stream(spark: SparkSession, source_dir: str, out_dir: str,
                              checkpoint_dir: str, **kw) -> StreamingQuery:
    """Keep daily mean likes and comments over all arrived posts, late posts included."""
    posts = read_arriving(spark, source_dir, POSTS, files_per_batch=kw.pop("files_per_batch", None))
    return keep_aggregate(engagement.engagement_by_date(posts), out_dir, checkpoint_dir, **kw)


def merge_posts_profiles_stream(spark: SparkSession, source_dir: str, profiles: DataFrame,
                                out_dir: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Join arriving posts to the profile table and append the merged rows.

    The profile table is taken as its files are when the job starts; profile records added later
    are joined after a restart, to posts that arrive from then on. It is joined like any table: Spark broadcasts it only
    when its size is known to be under the broadcast threshold.
    """
    posts = read_arriving(spark, source_dir, POSTS, files_per_batch=kw.pop("files_per_batch", None))
    return append_rows(joins.merge_drop_clashes(posts, profiles), out_dir, checkpoint_dir, **kw)


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current content of a streaming job's output: appended rows, or the latest complete result."""
    return spark.read.parquet(max(complete_versions(spark, out_dir), default=out_dir))


def distinct_posts_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, *,
                          available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the newest record of every post over all arrived posts, however late a record comes.

    Each batch adds the newest of its own records per post to the stored table; ``read_distinct_posts``
    settles between batches. So a batch costs no more than its own rows, no state grows with the
    number of posts, and a batch written twice after a failure changes nothing.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        engagement.newest_posts(batch).write.mode("append").parquet(out_dir)

    posts = read_arriving(spark, source_dir, POSTS, files_per_batch=files_per_batch)
    return _run(posts.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add), available_now)


def read_distinct_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per post: its record with the highest ``sid`` among all that ``distinct_posts_stream`` has stored."""
    return engagement.newest_posts(spark.read.schema(POSTS).parquet(out_dir))
