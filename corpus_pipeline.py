"""Convert raw documents to token IDs: filter, deduplicate lines and documents, mix, and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema. Extra columns are dropped, all columns are nullable,
and empty input yields empty output. Duplicate rows are processed identically, and only
near-deduplication collapses them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.llm.corpus import read_corpus_table
from riskgate.llm.line_dedup import drop_common_lines
from riskgate.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    source_sizes,
    with_cyclic_weights,
)
from riskgate.llm.near_dedup import NearDuplicateFinder
from riskgate.llm.quality_rules import filter_quality_documents
from riskgate.llm.texts import word_count
from riskgate.llm.tokenizing import PieceModel
from riskgate.session import materialize_job_result

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply quality rules calibrated on ``labels``. Null and empty texts are always dropped."""
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    return filter_quality_documents(docs.select(DOCUMENT_COLUMNS), labels_df)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents. Rows are kept even if left with empty text."""
    stripped_df = drop_common_lines(docs.select(DOCUMENT_COLUMNS))
    return stripped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates.

    Texts with no words form a single cluster.
    """
    return NearDuplicateFinder().keep_one_per_class(docs.select(DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ID."""
    rates_df = compute_sampling_rates(
        with_cyclic_weights(source_sizes(docs, word_count()))
    )
    return mix_sources(docs.select(DOCUMENT_COLUMNS), rates_df)


def encode_to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with SentencePiece IDs (none for null) and verify the decode round trip."""
    return PieceModel.load().encode(docs.select(DOCUMENT_COLUMNS), verify=True)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_to_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_job_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
