"""CSV export and import of alerts, with lossless round trips for strings and timestamps."""

import uuid
from datetime import UTC, datetime
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.times import ISO_TIME_OPTIONS
from riskgate.schemas import ALERT_FIELDS, to_ddl, wire_name
from riskgate.sources.files import Folder

# RFC 4180 quoting. Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = ISO_TIME_OPTIONS | {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_alerts_csv(
    alerts: DataFrame, export_dir: str, now: datetime | None = None
) -> str:
    """Write alerts to a new directory named by the UTC date and minute, and return its path."""
    export_root = Folder(alerts.sparkSession, export_dir)
    base_name = f"alerts_{(now or datetime.now(UTC)).astimezone(UTC):%Y%m%d_%H%M}"
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    path = export_root.path_of(
        next(name for name in candidates if not export_root.exists(name))
    )
    fields = [F.col(name).alias(wire_name(name)) for name in ALERT_FIELDS]
    alerts.select(*fields).write.options(**_CSV_OPTIONS).csv(path)
    return path


def read_alerts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read alerts from a CSV export."""
    schema = to_ddl({wire_name(name): dtype for name, dtype in ALERT_FIELDS.items()})
    # Use a unique nullValue; with the empty default, quoted empty strings are also read as null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path).toDF(*ALERT_FIELDS)
