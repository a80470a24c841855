"""The wire format of the transaction topic: a UTF-8 JSON object, keyed by user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgate.functions.json_fields import (
    BODY,
    has_value,
    json_record,
    with_exact_json_fields,
)
from riskgate.functions.numbers import any_of, finite, null_to_zero
from riskgate.functions.reuse import built_once
from riskgate.schemas import TRANSACTION_FIELDS

STATUS_OK = "ok"
ERROR_STATUSES = ("empty", "malformed", "bad_field", "no_id")

NUMERIC_FIELDS = ("amount", "latitude", "longitude")

# Fields of a published message, in serialization order.
MESSAGE_FIELDS = (
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "event_time",
    "country",
    "merchant_category",
    "transaction_type",
    "ip_address",
    "device_fingerprint",
    "latitude",
    "longitude",
    "is_fraud",
    "fraud_type",
    "fraud_score",
)


def decode(
    messages_df: DataFrame, extra_fields: dict[str, str] | None = None
) -> DataFrame:
    """Parse batch or streaming messages, adding the twelve transaction fields and a ``status``.

    The status is the first match among ``empty``, ``malformed`` (not a UTF-8 JSON object),
    ``bad_field`` (a number or timestamp is present but unparseable), ``no_id`` and ``ok``. An
    invalid field becomes null without affecting the others. ``msg_value`` is retained only for
    messages that are not ``ok``. ``extra_fields`` maps additional JSON keys to their data types.
    """
    raw_value = F.col("msg_value")
    dtypes = TRANSACTION_FIELDS | (extra_fields or {})
    return (
        with_exact_json_fields(
            messages_df, F.try_validate_utf8(raw_value.cast("string")), dtypes
        )
        .withColumn("status", _status())
        .withColumn("msg_value", F.when(F.col("status") != STATUS_OK, raw_value))
        .drop(BODY)
    )


def accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the valid messages, ready for screening."""
    return decoded_df.where(F.col("status") == STATUS_OK).drop(
        "status", "msg_key", "msg_value"
    )


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with their status and raw bytes."""
    return decoded_df.where(F.col("status") != STATUS_OK).drop(*TRANSACTION_FIELDS)


def encode(records_df: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` as UTF-8 bytes. JSON has no NaN, so it becomes null."""
    cleaned_df = records_df.withColumns({name: finite(name) for name in NUMERIC_FIELDS})
    return cleaned_df.withColumns(
        {
            "msg_key": F.col("user_id").cast("binary"),
            "msg_value": json_record(MESSAGE_FIELDS).cast("binary"),
        }
    )


@built_once
def _status() -> Column:
    has_bad_field = any_of(
        F.isnull(c) & has_value(c) for c in (*NUMERIC_FIELDS, "event_time")
    )
    return (
        F.when(null_to_zero(F.length("msg_value")) == 0, "empty")
        .when(F.isnull(BODY), "malformed")
        .when(has_bad_field, "bad_field")
        .when(F.isnull("transaction_id"), "no_id")
        .otherwise(STATUS_OK)
    )
