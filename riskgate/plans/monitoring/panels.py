"""Dashboard tables and charts built from the stored alert and live feeds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.functions.display import EM_DASH, amount_text, score_text
from riskgate.functions.numbers import null_to_zero
from riskgate.functions.rules import RULE_CODES
from riskgate.operators.running import rows_before, with_running_aggregates, sum_overall
from riskgate.operators.verdicts import SCORE_THRESHOLD
from riskgate.session import materialize
from riskgate.sources.feeds import get_latest_items, parse_alerts, parse_live_records
from riskgate.sources.tables import literal_rows, read_table

# Number of latest items read from each feed per refresh, and number displayed.
ALERTS_READ, ALERTS_SHOWN = 100, 50
LIVE_READ, LIVE_SHOWN = 50, 30

SCORE_BINS = 30


@dataclass(frozen=True)
class AlertFilter:
    """A type and minimum score filter. A null type matches any ``types``; empty means all types."""

    types: tuple[str, ...] = RULE_CODES
    min_score: float = SCORE_THRESHOLD

    def matches(self) -> Column:
        """Return the filter predicate. Alerts with a null score never match."""
        meets_min_score = F.col("fraud_score") >= self.min_score
        if not self.types:
            return meets_min_score
        return meets_min_score & (
            F.isnull("fraud_type") | F.col("fraud_type").isin(*self.types)
        )


DEFAULT_FILTER = AlertFilter()


def recent_alerts(alert_feed: DataFrame, *fields: str) -> DataFrame:
    """Parse the latest alerts, dropping malformed items without backfilling from older ones."""
    return parse_alerts(get_latest_items(alert_feed, ALERTS_READ), *fields)


def get_recent_live_records(live_feed: DataFrame) -> DataFrame:
    """Parse the latest live feed items, dropping malformed ones."""
    return parse_live_records(get_latest_items(live_feed, LIVE_READ))


def alert_table(
    alerts: DataFrame, alert_filter: AlertFilter = DEFAULT_FILTER
) -> DataFrame:
    """Return the latest alerts matching the filter, formatted for display."""
    return _latest_with_line_numbers(
        alerts.where(alert_filter.matches()), ALERTS_SHOWN
    ).select(
        "line_no",
        "push_seq",
        "event_time",
        "user_id",
        "fraud_type",
        score_text(),
        amount_text(),
        "currency",
        "country",
    )


def live_table(live_records: DataFrame) -> DataFrame:
    """Return the latest live records, formatted for display."""
    return _latest_with_line_numbers(live_records, LIVE_SHOWN).select(
        "line_no",
        "push_seq",
        "event_time",
        "user_id",
        "transaction_type",
        "merchant_category",
        amount_text(),
        "currency",
        score_text(),
        "is_fraud",
    )


def type_breakdown(alerts: DataFrame, type_names: DataFrame) -> DataFrame:
    """Count alerts per fraud type, with display label, share and rank.

    Ranking runs in a single task, so pass only recent alerts or alerts with rule-assigned types.
    """
    counts = alerts.dropna(subset="fraud_type").groupBy("fraud_type").count()
    global_window = Window.partitionBy()
    return counts.join(type_names, "fraud_type", "left").select(
        "fraud_type",
        _type_label(),
        F.col("count").alias("alerts"),
        (F.col("count") / F.sum("count").over(global_window)).alias("share"),
        F.row_number()
        .over(global_window.orderBy(F.desc("count"), "fraud_type"))
        .alias("type_rank"),
    )


def compare_type_distributions(
    alerts: DataFrame, recent: DataFrame, type_names: DataFrame
) -> DataFrame:
    """Return each fraud type's overall and recent alert count and share, ranked by recent count."""
    is_recent = F.col("is_recent")
    combined = alerts.withColumn("is_recent", F.lit(False)).unionByName(
        recent.withColumn("is_recent", F.lit(True))
    )
    counts = (
        combined.dropna(subset="fraud_type")
        .groupBy("fraud_type")
        .agg(
            F.count_if(~is_recent).alias("alerts"),
            F.count_if(is_recent).alias("recent_alerts"),
        )
        .withColumn("descending", -F.col("recent_alerts"))
    )
    running_aggs = {
        "ahead": rows_before(),
        "all_alerts": sum_overall("alerts"),
        "all_recent": sum_overall("recent_alerts"),
    }
    ranked = with_running_aggregates(
        materialize(counts), [], ["descending", "fraud_type"], running_aggs
    )
    return ranked.join(type_names, "fraud_type", "left").select(
        "fraud_type",
        _type_label(),
        "alerts",
        (F.col("alerts") / F.col("all_alerts")).alias("share"),
        "recent_alerts",
        null_to_zero(F.try_divide("recent_alerts", "all_recent")).alias("recent_share"),
        (F.col("ahead") + 1).cast("int").alias("recent_rank"),
    )


def score_histogram(alerts: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Count alerts in equal-width score bins from 0 to 1, including empty bins."""

    def score_to_bin(score: Column) -> Column:
        return F.least(F.floor(score * SCORE_BINS), F.lit(SCORE_BINS - 1)).cast("int")

    score = F.col("fraud_score")
    bin_no = F.col("bin_no")
    counts = (
        alerts.where(score.between(0, 1))
        .groupBy(score_to_bin(score).alias("bin_no"))
        .count()
    )
    bin_numbers = F.explode(F.sequence(F.lit(0), F.lit(SCORE_BINS - 1)))
    bins = literal_rows(alerts.sparkSession, bin_numbers.alias("bin_no"))
    return bins.join(counts, "bin_no", "left").select(
        "bin_no",
        (bin_no / SCORE_BINS).alias("lower_edge"),
        ((bin_no + 1) / SCORE_BINS).alias("upper_edge"),
        null_to_zero("count").alias("alerts"),
        (bin_no == score_to_bin(F.lit(threshold))).alias("holds_threshold"),
    )


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's alert table using the default filter.

    Returns up to 50 of the latest 100 feed items, with score and amount formatted as strings.
    """
    return alert_table(recent_alerts(read_table(spark, data_dir, "alert_feed")))


def live_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's table of the latest screened transactions.

    Returns up to 30 of the latest 50 feed items, with score and amount formatted as strings.
    """
    return live_table(get_recent_live_records(read_table(spark, data_dir, "live_feed")))


def stored_alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud type distributions of the full feed and the dashboard's recent alerts.

    Returns one row per type. A gap between the two shares means that recent alerts differ from the
    usual distribution.
    """
    feed, type_names = (
        read_table(spark, data_dir, table) for table in ("alert_feed", "fraud_types")
    )
    alerts = parse_alerts(feed, "fraud_type")
    recent = recent_alerts(feed, "fraud_type")
    return compare_type_distributions(alerts, recent, type_names)


def alert_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the score distributions of the full feed and the dashboard's recent alerts.

    Returns one row per bin, marking the threshold bin to show how many alerts the model also flags.
    """
    feed = read_table(spark, data_dir, "alert_feed")
    recent = score_histogram(recent_alerts(feed, "fraud_score")).select(
        "bin_no", F.col("alerts").alias("recent_alerts"), "holds_threshold"
    )
    overall = score_histogram(parse_alerts(feed, "fraud_score")).drop("holds_threshold")
    return overall.join(recent, "bin_no")


def _type_label() -> Column:
    """Combine the type code and display name, using the code as the name if none is found."""
    display_name = F.coalesce("type_name", "fraud_type")
    return F.concat_ws(f" {EM_DASH} ", "fraud_type", display_name).alias("type_label")


def _latest_with_line_numbers(records: DataFrame, limit: int) -> DataFrame:
    line_no = F.row_number().over(Window.orderBy(F.desc("push_seq")))
    return get_latest_items(records, limit).withColumn("line_no", line_no)
