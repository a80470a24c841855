"""Compression-based language identification: predict the language with the shortest code length.

Spark counts byte n-grams over all training texts and builds one static context tree per language.
Scoring is then a single pass without a shuffle. If the counts are too large to send to every task,
they stay in a DataFrame and the same code lengths are computed with joins.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskgate.functions.literals import folded_literal
from riskgate.llm.context_tree import ContextTree
from riskgate.llm.corpus import is_held_out, quoted, read_corpus_table
from riskgate.llm.gram_table import compute_code_lengths_by_join
from riskgate.llm.texts import (
    CHUNK_BYTES,
    flatten_bytes,
    map_texts,
    factorize,
    text_or_empty,
)
from riskgate.session import materialize

UNDETERMINED = "und"
MAX_ORDER = 6
# Padding for the context before the start of a text. This byte never occurs in UTF-8.
START_BYTE = 0xFF
# Each task buffers counts in memory, then aggregates and flushes them at this many rows.
MAX_PENDING_COUNTS = 2**20
# Target group size for join-based scoring, measured as bytes times the number of languages.
GROUP_CODE_LENGTHS = 2**23
# Per-row overhead added to the text size when sizing groups.
ROW_BYTES = 64

PREDICTION_SCHEMA = "lang_pred string, score double, code_bits double"


@dataclass(frozen=True)
class LanguageModel:
    """In-memory model with one static context tree per language, in alphabetical order."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 3, max_grams: int = 2**20
    ) -> "LanguageModel | JoinedLanguageModel":
        """Train on the full text of every row that has a ``lang`` and a non-empty ``text``.

        Contexts are up to ``order`` bytes long, and no n-grams are pruned. Models with up to
        ``max_grams`` n-grams are held in memory as trees, and larger ones stay in a DataFrame; the
        limit does not affect predictions. Rows are not deduplicated.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
        counts = materialize(count_ngrams(documents, order))
        if counts.count() > max_grams:
            languages = sorted(
                name for (name,) in counts.select("lang").distinct().collect()
            )
            return JoinedLanguageModel(counts, languages, order)
        table = counts.select("lang", "order", "gram", "count").toArrow()

        trees = {}
        for language in sorted(table["lang"].unique().to_pylist()):
            lang_counts = table.filter(pc.equal(table["lang"], language)).drop_columns(
                "lang"
            )
            trees[language] = ContextTree.from_counts(
                *map(np.asarray, lang_counts.columns), order
            )
        return cls(trees, order)

    def identify(self, documents: DataFrame, keep_text: bool = False) -> DataFrame:
        """Add ``lang_pred``, its posterior ``score`` under equal priors, and its ``code_bits``.

        Only ``text`` is used, without truncation. Ties are broken alphabetically by language. Null
        texts, texts without letters, and all texts if the model is empty get ``und`` with score 0
        and null bits. Returns one row per input row, so empty input returns no rows. The new
        columns replace existing columns of the same name.
        """
        return map_texts(
            documents, self._predict, PREDICTION_SCHEMA, keep_text=keep_text
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (columns) under each language (rows)."""
        return _text_code_lengths(
            texts, self.order, [tree.code_lengths for tree in self.trees.values()]
        )

    def _predict(self, texts: pa.Array) -> list:
        if not self.trees:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None)]
        return _build_predictions(texts, [*self.trees], self.code_lengths(texts))


@dataclass(frozen=True)
class JoinedLanguageModel:
    """Model backed by a DataFrame of all n-gram counts, with languages in alphabetical order."""

    counts: DataFrame
    languages: list[str]
    order: int

    def identify(self, documents: DataFrame, keep_text: bool = False) -> DataFrame:
        """Equivalent to ``LanguageModel.identify``, but no task loads the whole model.

        Rows are hashed evenly into groups, and each group is joined to its n-grams' code lengths.
        """
        languages = self.languages
        order = self.order
        prediction_schema = StructType.fromDDL(PREDICTION_SCHEMA)
        passthrough_columns = documents.drop(
            *prediction_schema.names, *([] if keep_text else ["text"])
        ).columns
        aliases = [f"_{i}" for i in range(len(passthrough_columns))]
        df = documents.select(*map(quoted, passthrough_columns), text_or_empty()).toDF(
            *aliases, "text"
        )
        df = self._grouped(df)
        ngrams = materialize(
            df.select("group", "text")
            .groupBy("group")
            .applyInArrow(
                lambda group: _distinct_ngrams(group, order), "group long, gram long"
            )
        )
        code_lengths = ngrams.join(
            self._lengths(ngrams.select("gram").distinct()), "gram"
        )
        cogrouped = df.groupBy("group").cogroup(code_lengths.groupBy("group"))
        output_schema = StructType([*df.select(aliases).schema, *prediction_schema])
        predictions = cogrouped.applyInArrow(
            lambda group, bits: _predict_group(
                group, bits, languages, order, output_schema
            ),
            output_schema,
        )
        return predictions.toDF(*passthrough_columns, *prediction_schema.names)

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Assign each row a ``group`` by hash, materialized so it is stable across passes."""
        df = materialize(
            df.withColumn("group", F.xxhash64(F.monotonically_increasing_id()))
        )
        ((total_bytes,),) = df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).collect()
        n_groups = math.ceil(
            (total_bytes or 1) * len(self.languages) / GROUP_CODE_LENGTHS
        )
        return df.withColumn("group", F.pmod("group", F.lit(n_groups)))

    def _lengths(self, ngrams: DataFrame) -> DataFrame:
        """Return each n-gram's code lengths as a ``bits`` array ordered by language."""
        all_languages = F.explode(folded_literal(self.languages, "array<string>"))
        lookup_keys = materialize(ngrams).withColumn("lang", all_languages)
        by_language = F.sort_array(F.collect_list(F.struct("lang", "bits")))
        code_lengths = compute_code_lengths_by_join(
            lookup_keys, self.counts, self.order
        )
        return code_lengths.groupBy("gram").agg(by_language["bits"].alias("bits"))


def count_ngrams(documents: DataFrame, order: int) -> DataFrame:
    """Count each ``gram`` by ``lang``, for every context length from 0 to ``order``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for ngrams, _ in _iter_ngram_blocks(texts, order):
                    unique_ngrams, counts = pc.value_counts(ngrams).flatten()
                    columns = [
                        pa.repeat(language, len(unique_ngrams)),
                        unique_ngrams,
                        counts,
                    ]
                    pending.append(pa.table(columns, ["lang", "gram", "count"]))
                    if sum(map(len, pending)) >= MAX_PENDING_COUNTS:
                        yield from _merge_counts(pending)
                        pending = []
        if pending:
            yield from _merge_counts(pending)

    max_order_counts = (
        documents.select("lang", "text")
        .dropna()
        .mapInArrow(count_partition, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    return (
        max_order_counts.withColumn(
            "order", F.explode(F.sequence(F.lit(0), F.lit(order)))
        )
        .groupBy(
            "lang", "order", F.expr("gram % shiftleft(256L, 8 * order)").alias("gram")
        )
        .agg(F.sum("count").alias("count"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% held-out split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = LanguageModel.fit(documents.where(~is_held_out()))
    return model.identify(
        documents.select("doc_id", is_held_out().alias("held_out"), "text")
    )


def _text_code_lengths(
    texts: pa.Array, order: int, scorers: Sequence[Callable[[np.ndarray], np.ndarray]]
) -> np.ndarray:
    """Return the code length in bits of each text (columns) under each scorer (rows).

    Each scorer maps a sorted array of n-grams to their code lengths.
    """
    bits = np.zeros((len(scorers), len(texts)))
    for ngrams, offsets in _iter_ngram_blocks(texts, order):
        ngram_ids, unique_ngrams = factorize(ngrams)
        sort_idx = np.argsort(unique_ngrams)
        code_lengths = np.empty(len(unique_ngrams))
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        for row, scorer in zip(bits, scorers):
            code_lengths[sort_idx] = scorer(unique_ngrams[sort_idx])
            row[non_empty_idx] += np.add.reduceat(
                code_lengths[ngram_ids], offsets[non_empty_idx]
            )
    return bits


def _build_predictions(
    texts: pa.Array, languages: list[str], bits: np.ndarray
) -> list[pa.Array]:
    min_bits = bits.min(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    return [
        pc.if_else(
            has_letter, pa.array(languages).take(bits.argmin(axis=0)), UNDETERMINED
        ),
        pc.if_else(has_letter, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0),
        pc.if_else(has_letter, min_bits, None),
    ]


def _distinct_ngrams(rows: pa.Table, order: int) -> pa.Table:
    blocks = _iter_ngram_blocks(rows["text"].combine_chunks(), order)
    ngrams = pa.chunked_array(
        [pc.unique(block) for block, _ in blocks], pa.int64()
    ).unique()
    return pa.table({"group": pa.repeat(rows["group"][0], len(ngrams)), "gram": ngrams})


def _predict_group(
    rows: pa.Table,
    code_lengths: pa.Table,
    languages: list[str],
    order: int,
    schema: StructType,
) -> pa.Table:
    texts = rows["text"].combine_chunks()
    code_lengths = code_lengths.sort_by("gram")
    ngrams = code_lengths["gram"].to_numpy()
    bits = pc.list_flatten(code_lengths["bits"]).to_numpy().reshape(-1, len(languages))
    scorers = [
        lambda keys, lang_bits=lang_bits: lang_bits[ngrams.searchsorted(keys)]
        for lang_bits in bits.T
    ]
    predictions = _build_predictions(
        texts, languages, _text_code_lengths(texts, order, scorers)
    )
    passthrough = rows.drop_columns(["text", "group"])
    return pa.table([*passthrough.columns, *predictions], schema.names).cast(
        to_arrow_schema(schema)
    )


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded blocks of the n-grams ending at each byte, with each block's text offsets."""
    data, offsets = flatten_bytes(texts)
    data = np.concatenate([np.full(order, START_BYTE, np.uint8), data])
    for start in range(0, offsets[-1], CHUNK_BYTES):
        size = min(CHUNK_BYTES, offsets[-1] - start)
        ngrams = np.zeros(size, np.int64)
        for shift in range(order + 1):
            ngrams <<= 8
            ngrams |= data[start + shift : start + shift + size]
        for prefix_len in range(1, order + 1):
            positions = offsets[:-1] + prefix_len - 1 - start
            ngrams[positions[(positions >= 0) & (positions < size)]] |= (
                256 ** (order + 1) - 256**prefix_len
            )
        yield ngrams, np.clip(offsets - start, 0, size)


def _merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    groups = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
    return (
        groups.aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
        .to_batches()
    )
