"""Account takeover signals: impossible travel, new devices and dormant account reactivation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.functions.geo import haversine_km, has_valid_coordinates
from riskgate.functions.identifiers import valid_device_or_null
from riskgate.functions.numbers import all_not_null, finite, null_to_false, null_to_zero
from riskgate.functions.times import DAY, SECOND, micros_between, utc_day
from riskgate.operators.running import last_before, rows_before, with_running_aggregates
from riskgate.operators.selection import first_per_group
from riskgate.session import materialize
from riskgate.sources.tables import read_transactions

MIN_TRAVEL_KM = 100
MAX_SPEED_KMH = 900

DORMANT_DAYS = 14

EVENT_ORDER = ["event_time", "seq"]


def detect_impossible_travel(
    transactions: DataFrame,
    min_km: float = MIN_TRAVEL_KM,
    max_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Find transactions that imply an impossible travel speed from the user's previous one."""
    geolocated = transactions.where(
        all_not_null("user_id", "event_time") & has_valid_coordinates()
    )
    location = F.struct("seq", "event_time", "latitude", "longitude")
    trips = with_running_aggregates(
        geolocated, ["user_id"], EVENT_ORDER, {"previous": last_before(location)}
    ).select(
        "seq",
        "user_id",
        F.col("previous.seq").alias("previous_seq"),
        haversine_km(F.col("previous"), location).alias("distance_km"),
        (micros_between("previous.event_time", "event_time") / SECOND).alias(
            "elapsed_seconds"
        ),
    )
    distance = F.col("distance_km")
    return trips.where(
        (distance > min_km) & (distance * 3600 > max_kmh * F.col("elapsed_seconds"))
    )


def detect_new_devices(transactions: DataFrame) -> DataFrame:
    """Find the first use of each additional device per user, flagging if the country is also new."""
    device_events = transactions.where(
        all_not_null("user_id", "event_time", valid_device_or_null())
    )

    def get_first_occurrences(col_name: str) -> DataFrame:
        events = device_events.select("user_id", col_name, *EVENT_ORDER).dropna(
            subset=col_name
        )
        return first_per_group(events, ["user_id", col_name], EVENT_ORDER)

    devices = materialize(get_first_occurrences("device_fingerprint"))
    ranked_devices = with_running_aggregates(
        devices, ["user_id"], EVENT_ORDER, {"known_devices": rows_before()}
    )
    new_countries = get_first_occurrences("country").select(
        "seq", F.lit(True).alias("new_country")
    )
    new_devices = ranked_devices.where(F.col("known_devices") > 0).join(
        new_countries, "seq", "left"
    )
    return new_devices.select(
        "seq",
        "user_id",
        "device_fingerprint",
        "event_time",
        "known_devices",
        null_to_false("new_country").alias("new_country"),
    )


def detect_reactivations(
    transactions: DataFrame, dormant_days: int = DORMANT_DAYS
) -> DataFrame:
    """Find the days on which a dormant account became active again, with that day's spend.

    ``earlier_peak`` is the user's highest prior daily spend. Pre-aggregation limits the window to
    one row per user and day, regardless of transaction volume.
    """
    daily_activity = (
        transactions.dropna(subset=["user_id", "event_time"])
        .groupBy("user_id", utc_day("event_time"))
        .agg(
            F.min("event_time").alias("woke_at"),
            F.max("event_time").alias("last_at"),
            F.count("*").alias("transactions"),
            null_to_zero(F.sum(finite("amount"))).alias("total_amount"),
        )
    )
    prior_days_window = Window.partitionBy("user_id").orderBy("woke_at")
    prior_days_window = prior_days_window.rowsBetween(Window.unboundedPreceding, -1)
    with_prior_activity = daily_activity.select(
        "user_id",
        F.max("last_at").over(prior_days_window).alias("silent_since"),
        "woke_at",
        "transactions",
        "total_amount",
        F.max("total_amount").over(prior_days_window).alias("earlier_peak"),
    )
    return with_prior_activity.where(
        micros_between("silent_since", "woke_at") >= dormant_days * DAY
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all impossible travel in the history.

    Returns one row per transaction at a location the user could not have reached in time, which
    suggests a cloned card.
    """
    return detect_impossible_travel(read_transactions(spark, data_dir))


def new_device_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first use of every new device in the history.

    Returns one row per user and additional device. A new device can indicate identity theft,
    especially in a new country.
    """
    return detect_new_devices(read_transactions(spark, data_dir))


def dormant_account_wakeups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all account reactivations in the history after at least two weeks of inactivity.

    Returns one row per user and reactivation. Dormant accounts are takeover targets because they
    go unmonitored.
    """
    return detect_reactivations(read_transactions(spark, data_dir))
