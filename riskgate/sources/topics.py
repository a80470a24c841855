"""Transaction topic backed by a Kafka broker or by a directory that emulates one.

Both backends read and write rows with the ``topic_messages`` schema.
"""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.operators.arrivals import load_index, write_parts
from riskgate.session import scratch_space
from riskgate.sources.files import Folder
from riskgate.sources.replay import stream_files
from riskgate.sources.tables import table_schema

# Serializes transactions to messages, using each transaction's ``seq`` as the offset.
Encode = Callable[[DataFrame], DataFrame]

KAFKA_SCHEME = "kafka://"
DEFAULT_TOPIC = "transactions"

# Kafka producer settings. A single in-flight request prevents retries from reordering messages.
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.retries": "5",
    "kafka.retry.backoff.ms": "200",
    "kafka.linger.ms": "5",
    "kafka.compression.type": "snappy",
    "kafka.max.in.flight.requests.per.connection": "1",
}

# Kafka offsets are per partition, so this many low bits of ``msg_offset`` hold the partition ID.
PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Each publish adds one ``load=<number>`` directory."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages."""
        reader = spark.read.schema(table_schema("topic_messages"))
        return reader.parquet(str(self.path), recursiveFileLookup=True)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the messages, oldest file first."""
        options = {"spread": True, "recursiveFileLookup": "true"}
        return stream_files(
            spark, self.path, "topic_messages", self.files_per_batch, **options
        )

    def publish(self, transactions: DataFrame, encode: Encode) -> int:
        """Atomically append unpublished transactions and return their count.

        Offsets increase within each file and across files in name order, which preserves per-user
        ordering without partitioning by user.
        """
        pending_df = self.unpublished(transactions)
        return self.append(
            encode(pending_df.repartitionByRange("seq").sortWithinPartitions("seq"))
        )

    def unpublished(self, transactions: DataFrame) -> DataFrame:
        """Return rows whose ``seq`` is not in the topic, scanning only their offset range."""
        spark = transactions.sparkSession
        if not Folder(spark, self.path).names():
            return transactions
        published = self.read(spark).select(F.col("msg_offset").alias("seq"))
        bounds = transactions.agg(F.min("seq"), F.max("seq")).first()
        return transactions.join(
            published.where(F.col("seq").between(*bounds)), "seq", "left_anti"
        )

    def append(self, messages: DataFrame) -> int:
        """Stage messages in a hidden directory, commit them as the next load, return the count."""
        spark = messages.sparkSession
        folder = Folder(spark, self.path)
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        load_dir = f"load={len(folder.names()):08d}"
        try:
            messages.write.parquet(folder.path_of(f"{staging_dir}/{load_dir}"))
            count = (
                FolderTopic(folder.path_of(f"{staging_dir}/{load_dir}"))
                .read(spark)
                .count()
            )
            if count:
                folder.rename(f"{staging_dir}/{load_dir}", load_dir)
        finally:
            folder.remove(staging_dir)
        return count


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``ledger`` is a directory that records published offsets so that a rerun can skip them.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    ledger: str | None = None
    messages_per_batch: int = 20_000_000

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, or resume from a checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.messages_per_batch,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, transactions: DataFrame, encode: Encode) -> int:
        """Publish the transactions missing from the ledger and return their count.

        Rows are encoded once and staged in bounded batches. Within a batch, one task sends all of a
        user's messages in order. A failure can duplicate messages from the in-flight batch.
        """
        spark = transactions.sparkSession
        ledger = self.ledger and FolderTopic(self.ledger)
        pending_df = ledger.unpublished(transactions) if ledger else transactions
        total = pending_df.count()
        offsets = pending_df.select(F.col("seq").alias("msg_offset"))
        batch_index = load_index(
            offsets, "msg_offset", math.ceil(total / self.messages_per_batch)
        )
        partition_key = F.coalesce(
            "msg_key", F.col("msg_offset").cast("string").cast("binary")
        )
        with scratch_space(spark):
            for batch_dir in write_parts(encode(pending_df), batch_index):
                batch_df = FolderTopic(batch_dir).read(spark)
                self.send(
                    batch_df.repartition(partition_key).sortWithinPartitions(
                        "msg_offset"
                    )
                )
                if ledger:
                    ledger.append(batch_df.select("msg_offset"))
        return total

    def send(self, messages: DataFrame) -> None:
        """Write messages to Kafka, preserving the order within each partition."""
        options = PRODUCER_OPTIONS | {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()


Topic = FolderTopic | KafkaTopic


def open_topic(address: str, ledger: str | None = None) -> Topic:
    """Open ``kafka://host:port[,host:port][/name]``, treating any other address as a directory."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC, ledger)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``topic_messages`` schema."""
    return records.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_time"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink's key/value schema."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
