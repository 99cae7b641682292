"""Keep the trusted feed table current as landed JSON documents arrive.

A Structured Streaming file source watches the landing folder; each
micro-batch of new documents is flattened with the batch rules of
``plans.films.feeds`` and written to the trusted table under its own
``batch_id`` partition.  The checkpoint records the source offsets durably
after every batch, so a restarted query resumes where it stopped.  If a stop
or a lost executor interrupts a batch after its rows were written but before
its offsets were committed, the batch is replayed with the same id and the
same files, and the dynamic partition overwrite replaces its earlier output:
every document is counted exactly once.  No aggregation state is kept, so
late documents need no watermark; they are flattened whenever they land.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshore.plans.films.feeds import FEED_COLUMNS, flatten_feeds

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def write_batch(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that makes replays of a batch idempotent."""
    def write(docs: DataFrame, batch_id: int) -> None:
        rows = flatten_feeds(docs).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table_path))
    return write


def start_feed_stream(spark: SparkSession, incoming_path: str, table_path: str, checkpoint_path: str,
                      max_files_per_batch: int | None = None, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the incremental job; with ``available_now`` it stops once caught up."""
    reader = spark.readStream.schema(DOCUMENT_SCHEMA).format("parquet")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    docs = reader.load(incoming_path)
    writer = (docs.writeStream.foreachBatch(write_batch(table_path))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(spark: SparkSession, incoming_path: str, table_path: str,
                        checkpoint_path: str, max_files_per_batch: int | None = None) -> None:
    """Process every document landed so far, then stop (one resumable run)."""
    query = start_feed_stream(spark, incoming_path, table_path, checkpoint_path, max_files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_trusted_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The trusted feed rows written so far (empty before the first batch)."""
    try:
        return spark.read.parquet(table_path).select(*FEED_COLUMNS)
    except Exception:  # no batch has written the table yet
        return spark.createDataFrame([], feed_schema())


def feed_schema() -> T.StructType:
    return T.StructType([
        T.StructField("path", T.StringType()), T.StructField("dataset", T.StringType()),
        T.StructField("label", T.StringType()), T.StructField("person", T.StringType()),
        T.StructField("person_id", T.LongType()), T.StructField("filme_id", T.LongType()),
        T.StructField("filme_titulo", T.StringType()), T.StructField("filme_data_lancamento", T.StringType()),
        T.StructField("filme_nota_media", T.DoubleType()), T.StructField("filme_votos", T.LongType()),
        T.StructField("filme_orcamento", T.LongType()), T.StructField("filme_receita", T.LongType()),
    ])
