"""Message topics: Kafka, or a dump of one with the same shape.

Every topic reader here returns the columns ``partition int, offset bigint,
timestamp timestamp, value binary`` (plus ``key`` where asked).  Jobs
downstream never care whether the rows came from a live broker or from a
Parquet dump of one, so the same operator serves tests, backfills and
production streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.sources.tables import read_table, stream_table

MESSAGE_COLUMNS = ["partition", "offset", "timestamp", "value"]
MESSAGE_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"

# Consumer settings Spark manages itself and refuses when forwarded.
_SPARK_MANAGED_KAFKA_KEYS = {
    "key.deserializer",
    "value.deserializer",
    "auto.offset.reset",
    "enable.auto.commit",
    "group.id",
}


def message_text(value: str | Column = "value") -> Column:
    """The message bytes as UTF-8 text; null stays null, empty stays empty."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has fewer splits than cores.

    Decoding JSON costs CPU per row.  A large topic dump already arrives in
    many splits and is left alone; a dump of a few big row groups would
    otherwise be decoded by a handful of tasks.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # no RDD view (e.g. a Spark Connect session): leave the plan as it is
        return df
    return df.repartition(cores) if splits < cores else df


def read_topic_dump(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a topic dump table, every message from the earliest offset on.

    Wrap it in :func:`spread` before decoding JSON; other jobs need no shuffle.
    """
    return read_table(spark, folder, name).select(*MESSAGE_COLUMNS)


def stream_topic_dump(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a topic dump folder with the fixed message schema; offsets are tracked per file."""
    df = stream_table(spark, folder, name, schema=MESSAGE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return df.select(*MESSAGE_COLUMNS)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    consumer_properties: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    Consumer properties are forwarded with the ``kafka.`` prefix, except the
    ones Spark manages (deserializers, offset reset, auto commit, group id):
    offsets live in the query checkpoint instead of the consumer group.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    for key, value in (consumer_properties or {}).items():
        if key in _SPARK_MANAGED_KAFKA_KEYS:
            continue
        opts[f"kafka.{key}"] = value
    return opts


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    consumer_properties: dict[str, str] | None = None,
    streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Kafka topic as messages (stream by default, or a batch range)."""
    opts = kafka_options(bootstrap_servers, topic, starting_offsets, consumer_properties)
    if streaming:
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        df = spark.readStream.format("kafka").options(**opts).load()
    else:
        df = spark.read.format("kafka").options(**opts).load()
    return df.select(*MESSAGE_COLUMNS)


def to_kafka_rows(df: DataFrame, value: Column, topic: str | None = None, key: Column | None = None) -> DataFrame:
    """Shape rows for Spark's Kafka sink: ``key`` (null by default) and ``value``."""
    cols = [
        (key if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.alias("value"),
    ]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    return df.select(*cols)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key``/``value`` rows to a topic (batch; at-least-once)."""
    (df.write.format("kafka")
       .option("kafka.bootstrap.servers", bootstrap_servers)
       .option("topic", topic)
       .save())
