"""Parse the raw topic and the stored live feed into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from riskgate.schemas import TRANSACTION_FIELDS
from riskgate.session import new_scratch_path
from riskgate.sources import messages
from riskgate.sources.feeds import parse_live_records
from riskgate.sources.store import Snapshot, TableStore
from riskgate.sources.tables import read_messages, read_table


def decode_topic(raw_messages: DataFrame, store: TableStore) -> Snapshot:
    """Write all messages to ``decoded``, and invalid ones with raw bytes to ``quarantine``."""
    with store.commit("decoding") as commit:
        decoded = commit.replace("decoded", messages.decode(raw_messages))
        commit.replace("quarantine", messages.rejected(decoded))
    return store.latest()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into a transaction with a validation status.

    Returns one row per message, so nothing is silently dropped. Invalid messages are also
    quarantined with their raw bytes.
    """
    store = TableStore(spark, new_scratch_path(spark, "decoding"))
    snapshot = decode_topic(read_messages(spark, data_dir), store)
    return snapshot.read("decoded").select("msg_offset", "status", *TRANSACTION_FIELDS)


def merged_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored live records from the stream and direct paths with a merged schema.

    Returns one row per item that is a JSON object, so the feed can be queried as a single table
    regardless of which path wrote it.
    """
    return parse_live_records(read_table(spark, data_dir, "live_feed"))
