"""Readers for the stored alert and live feeds: one JSON item per row, ordered by ``push_seq``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.json_fields import BODY, has_key, with_json_fields
from riskgate.functions.numbers import nan_to_null
from riskgate.schemas import ALERT_FIELDS, LIVE_FIELDS
from riskgate.sources.tables import read_table


def get_latest_items(feed_df: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most recently pushed items, including malformed ones."""
    return feed_df.orderBy(F.desc("push_seq")).limit(count)


def parse_alerts(feed_df: DataFrame, *fields: str) -> DataFrame:
    """Parse the given alert fields (all nine by default) into typed columns.

    Items that are not JSON objects are dropped. Fields of the wrong type become null.
    """
    return _parse(
        feed_df, {name: ALERT_FIELDS[name] for name in fields or ALERT_FIELDS}
    )


def parse_live_records(feed_df: DataFrame) -> DataFrame:
    """Parse live records from both paths. Only the direct path writes an ``ip_address`` key."""
    source_path = F.when(has_key("ip_address"), "direct").otherwise("stream")
    return _parse(feed_df, LIVE_FIELDS, source_path.alias("source_path"))


def read_alerts(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read all parseable alerts in the stored feed, with the given fields (all nine by default)."""
    return parse_alerts(read_table(spark, data_dir, "alert_feed"), *fields)


def _parse(
    feed_df: DataFrame, dtypes: dict[str, str], *extra_cols: Column
) -> DataFrame:
    df = with_json_fields(feed_df, F.col("item"), dtypes).where(F.isnotnull(BODY))
    double_cols = {
        name: nan_to_null(name) for name, dtype in dtypes.items() if dtype == "double"
    }
    return df.select(*feed_df.drop("item").columns, *extra_cols, *dtypes).withColumns(
        double_cols
    )
