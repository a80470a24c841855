"""Normalize empty and placeholder device and IP identifiers to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgate.schemas import UNKNOWN_DEVICE


def valid_device_or_null() -> Column:
    """Return the device fingerprint, or null if empty or ``UNKNOWN_DEVICE`` (case-insensitive)."""
    device = F.col("device_fingerprint")
    length_matches = F.octet_length(device) == len(UNKNOWN_DEVICE)
    is_placeholder = length_matches & (F.lower(device) == UNKNOWN_DEVICE.lower())
    return F.when((device != "") & ~is_placeholder, device)


def valid_ip_or_null() -> Column:
    """Return the IP address, or null if it is empty."""
    return F.nullif(F.col("ip_address"), F.lit(""))
