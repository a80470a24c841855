"""Builders for small test inputs. All users, addresses and transactions are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskgate.plans.screening.direct import screen_transactions
from riskgate.schemas import TABLES, TRANSACTION_FIELDS, wire_name
from riskgate.sources.store import derive_load_name
from riskgate.sources.tables import table_schema

NOON = datetime(2024, 3, 10, 12, tzinfo=UTC)

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}

ENCODER_CLASSES = {
    "currency": ["EUR", "MAD", "USD"],
    "transaction_type": ["CASH_OUT", "PAYMENT", "TRANSFER"],
    "merchant_category": ["food_dining", "home", "travel"],
}

# Scores 0.1875 for amounts up to 500. Larger amounts score 0.875 for a TRANSFER, else 0.625.
FOREST_TREES = [
    (7, [1, -1, -1], [2, -1, -1], [0, -1, -1], [500.0, 0, 0], [0.25, 0.0, 1.0]),
    (3, [-1], [-1], [-1], [0.0], [0.5]),
    (4, [2, -1, -1], [1, -1, -1], [0, -1, -1], [500.0, 0, 0], [0.5, 1.0, 0.125]),
    (
        5,
        [1, -1, 3, -1, -1],
        [2, -1, 4, -1, -1],
        [0, -1, 4, -1, -1],
        [500.0, 0, 1.0, 0, 0],
        [0.25, 0.125, 0.75, 0.0, 1.0],
    ),
]

MODEL_TABLES = {
    "forest_trees": [dict(zip(TABLES["forest_trees"], tree)) for tree in FOREST_TREES],
    "encoder_classes": [
        {"feature": feature, "class_value": value, "class_code": code}
        for feature, values in ENCODER_CLASSES.items()
        for code, value in enumerate(values)
    ],
}


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def transaction(seq: int, **overrides) -> dict:
    """Build a transaction record, defaulting to a payment that triggers no rules."""
    return {
        "seq": seq,
        "transaction_id": f"t-{seq}",
        "user_id": "ann",
        "amount": 100.0,
        "currency": "EUR",
        "event_time": at(seconds=seq),
        "latitude": 45.0,
        "longitude": 2.0,
        "ip_address": "10.0.0.1",
        "device_fingerprint": "phone",
        "merchant_category": "home",
        "transaction_type": "PAYMENT",
        "country": "FR",
        "label_is_fraud": False,
        "label_fraud_type": None,
        "input_score": 0.1,
        "latency_ms": 50.0,
        "received_at": at(seconds=seq + 1),
    } | overrides


def as_json(record: dict, fields=TRANSACTION_FIELDS, **options) -> str:
    payload = {wire_name(name): record[name] for name in fields if name in record}
    return json.dumps(payload, default=datetime.isoformat, **options)


def make_message(offset: int, raw: bytes | None = None, **overrides) -> dict:
    return {
        "msg_offset": offset,
        "msg_key": b"ann",
        "msg_value": (
            as_json(transaction(offset, **overrides)).encode() if raw is None else raw
        ),
        "broker_time": overrides.get("received_at", at(seconds=offset + 1)),
    }


def profile(user_id: str | None, **overrides) -> dict:
    return {
        "user_id": user_id,
        "avg_amount": 100.0,
        "std_amount": 10.0,
        "usual_country": "FR",
        "usual_device": "phone",
        "usual_categories": '["home"]',
        "total_transactions": 10,
        "account_age_days": 100,
        "refund_count_30d": 0,
        "created_at": at(days=-30),
    } | overrides


def counters(**fields: str) -> list[dict]:
    return [{"field_name": name, "field_text": text} for name, text in fields.items()]


def create_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(spark, rows: list[dict], table: str = "bank_transactions"):
    return spark.createDataFrame(create_arrow_table(table, rows), table_schema(table))


def history(spark, fields: str, rows: list[tuple], **shared):
    """Build a DataFrame of default transactions numbered from 0, overriding the named fields."""
    row_overrides = (shared | dict(zip(fields.split(), row)) for row in rows)
    return create_df(
        spark,
        [transaction(seq, **overrides) for seq, overrides in enumerate(row_overrides)],
    )


def create_df_from_tuples(spark, rows: list[tuple], schema: str):
    """Create a DataFrame via Arrow, so data is held in the JVM and scans need no Python workers."""
    names = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame(pa.table(dict(zip(names, zip(*rows)))), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet; unspecified tables are written empty."""
    for table in TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def deliver(
    source_dir: Path, rows: list[dict], table: str = "bank_transactions"
) -> None:
    """Add a Parquet file to a streaming source directory, with a later mtime than prior files."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    pq.write_table(create_arrow_table(table, rows), source_dir / "_draft")
    os.utime(source_dir / "_draft", (NOON.timestamp() + file_index,) * 2)
    (source_dir / "_draft").rename(source_dir / f"{file_index}.parquet")


def screen_single_batch(transactions, store, model, **settings):
    """Run direct screening on a DataFrame as a single idempotent batch."""
    job = screen_transactions(transactions, model, **settings)
    store.apply(
        derive_load_name(transactions, "seq"),
        0,
        lambda commit: job.write_batch(commit, transactions),
    )
    return store.latest()


def read_rows(data_dir: str, table: str = "bank_transactions") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
