"""Helpers for building small test corpora. All texts, pages and conversations are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT_SCHEMA = "doc_id long, text string"
LABEL_SCHEMA = "doc_id long, quality int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "nul\0byte nul\0byte",
    "no\xa0break space \x1c\x85",
    "😀 é 漢字 ẞ İ",
    "a\r\nA\r\n a \na\n",
    "x" * 5_000,
]


def table(spark, rows, schema: str):
    """Create a JVM-backed DataFrame from tuples, filling missing trailing values with null."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_text_df(spark, texts):
    return table(spark, enumerate(texts), TEXT_SCHEMA)


def add_conflicting_columns(df, *extra_names: str):
    """Add string columns whose names collide with the operators' internal and output columns."""
    common_names = [
        "_0",
        "_key",
        "_row",
        "_salt",
        "_spread",
        "_rank",
        "count",
        "document",
        "a.`b",
    ]
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*common_names, *extra_names])
    )


def prose(rng: random.Random, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate random words of two to eight letters, twelve per line."""
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )
