"""Exactly-once ingestion of daily drops of JSON Lines transaction files.

Each drop is a directory named ``arrival_day=YYYY-MM-DD``. Each line contains ``seq`` and the same
twelve transaction fields as a topic message.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.schemas import TRANSACTION_FIELDS
from riskgate.sources import messages
from riskgate.sources.replay import file_stream
from riskgate.sources.store import Commit
from riskgate.streaming.runner import StreamJob, cached


def ingest_drops(spark: SparkSession, drop_dir: str) -> StreamJob:
    """Build a job that loads new files into ``transactions`` and bad lines into ``quarantine``."""
    file_path = F.col("_metadata.file_path")
    arrival_day = F.regexp_extract(
        file_path, r"arrival_day=([^/]*)/[^/]*$", 1
    ).try_cast("date")
    lines = (
        file_stream(spark)
        .option("recursiveFileLookup", "true")
        .text(str(drop_dir))
        .select(
            file_path.alias("file_name"),
            arrival_day.alias("arrival_day"),
            F.col("value").cast("binary").alias("msg_value"),
        )
    )

    def write_batch(commit: Commit, decoded_df: DataFrame) -> None:
        with cached(decoded_df):
            valid_df = messages.accepted(decoded_df).select(
                "seq", "arrival_day", *TRANSACTION_FIELDS
            )
            commit.append("transactions", valid_df)
            invalid_df = messages.rejected(decoded_df).withColumnRenamed(
                "msg_value", "line"
            )
            commit.append("quarantine", invalid_df)

    return StreamJob(
        "file-drops", messages.decode(lines, {"seq": "bigint"}), write_batch
    )
