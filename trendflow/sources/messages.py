"""Message topics: the Kafka source and sink, and stored message logs read as streams.

A message log is a table of envelope rows (``key, value, topic, partition,
offset, timestamp, timestampType``), the shape the Kafka source delivers. It
can be read in batch or as a file stream, so jobs written against the Kafka
envelope run unchanged on stored feeds. Kafka itself needs the
``spark-sql-kafka-0-10`` package on the cluster.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.schemas import ENVELOPE_SCHEMA
from trendflow.sources.tables import read_parquet_stream

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str | dict = "latest", **options: str) -> DataFrame:
    """Subscribe to one Kafka topic as a stream of envelope rows."""
    if isinstance(starting_offsets, dict):
        starting_offsets = json.dumps({topic: {str(p): o for p, o in starting_offsets.items()}})
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_message_log(spark: SparkSession, path: str, topic: str, starting: str | dict = "earliest",
                     stream: bool = True, max_files_per_trigger: int | None = None,
                     start_position: str | None = None) -> DataFrame:
    """Read a stored message log subscribed to ``topic``, from a starting position.

    ``starting`` is ``"earliest"`` (every stored message), ``"latest"`` (only
    messages stored after the start: beyond each partition's current last
    offset) or ``{partition: first offset}``. Nothing is parsed, filtered
    otherwise or deduplicated. A job that restarts from ``"latest"`` names a
    folder of its own as ``start_position``, beside its checkpoint: the first start
    saves its position there and later ones use it, so nothing stored between is lost.
    """
    if stream:
        log = read_parquet_stream(spark, path, ENVELOPE_SCHEMA, max_files_per_trigger)
    else:
        log = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    log = log.where(F.col("topic") == F.lit(topic)).select(*ENVELOPE_COLUMNS)
    if starting == "earliest":
        return log
    if starting == "latest":
        ends = (spark.read.schema(ENVELOPE_SCHEMA).parquet(path).where(F.col("topic") == F.lit(topic))
                .groupBy("partition").agg(F.max("offset").alias("_end")))
        if start_position:
            ends.write.mode("ignore").parquet(start_position)
            ends = spark.read.schema(ends.schema).parquet(start_position)
        joined = log.join(F.broadcast(ends), "partition", "left")
        return joined.where(F.col("_end").isNull() | (F.col("offset") > F.col("_end"))).select(*ENVELOPE_COLUMNS)
    firsts = F.create_map(*[x for p, o in starting.items() for x in (F.lit(int(p)), F.lit(int(o)))])
    start = F.try_element_at(firsts, F.col("partition"))
    return log.where(start.isNull() | (F.col("offset") >= start))


def publish_lines_to_kafka(lines: DataFrame, bootstrap_servers: str, topic: str, value: str = "value") -> None:
    """Send each line unchanged as one keyless Kafka message; the write returns once flushed."""
    (lines.select(F.lit(None).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def publish_lines_to_log(lines: DataFrame, path: str, topic: str, value: str = "value") -> DataFrame:
    """Append each line unchanged as one keyless message to a stored message log.

    Partition is the writing task and offset the position within it; the
    write completes (all files committed) before this returns. Returns the
    messages written, read back from the log.
    """
    spark = lines.sparkSession
    messages = (lines.select(F.col(value).cast("binary").alias("value"))
                .select(F.lit(None).cast("binary").alias("key"), "value",
                        F.lit(topic).alias("topic"),
                        F.spark_partition_id().alias("partition"),
                        (F.monotonically_increasing_id()
                         - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("offset"),
                        F.current_timestamp().alias("timestamp"),
                        F.lit(0).alias("timestampType")))
    messages.write.mode("append").parquet(path)
    return read_message_log(spark, path, topic, stream=False)
