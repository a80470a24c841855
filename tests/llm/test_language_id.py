"""Tests for code lengths against a reference PPM coder and for accuracy on held-out documents."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskgate.llm import language_id
from riskgate.llm.language_id import (
    JoinedLanguageModel,
    LanguageModel,
    predicted_languages,
)
from tests.compare import collect_by_key, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_text_df,
    prose,
    table,
    add_conflicting_columns,
)

EXAMPLE_SCHEMA = "lang string, text string"
RNG = random.Random(4)
TRAINING_TEXTS = {
    "aa": [prose(RNG, 200, "abc"), "ab", "ab"],
    "zz": [prose(RNG, 200, "céz"), "z"],
}


def reference_code_length(corpus: list[str], text: str, order: int = 3) -> float:
    context_counts = defaultdict(Counter)
    for padded in (b"\xff" * order + document.encode() for document in corpus):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                context_counts[padded[pos - length : pos]][padded[pos]] += 1

    bits, padded = 0.0, b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        excluded = set()
        for counts in filter(
            None, (context_counts[padded[pos - n : pos]] for n in range(order, -1, -1))
        ):
            total = len(counts) + sum(
                n for byte, n in counts.items() if byte not in excluded
            )
            bits -= math.log2(counts.get(padded[pos], len(counts)) / total)
            if padded[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (language, text) for language, texts in TRAINING_TEXTS.items() for text in texts
    ]
    return table(
        spark,
        [*rows, (None, "unlabelled"), ("aa", None), ("silent", "")],
        EXAMPLE_SCHEMA,
    )


@pytest.fixture(scope="module")
def languages(examples) -> LanguageModel:
    return LanguageModel.fit(examples)


@pytest.mark.parametrize("block_bytes", [7, 2**20])
def test_code_lengths_match_reference_coder(languages, monkeypatch, block_bytes):
    monkeypatch.setattr(language_id, "CHUNK_BYTES", block_bytes)
    texts = [*EDGE_CASE_TEXTS[1:-1], "a", "", "ab", prose(RNG, 50, "abcéz")]
    expected = [
        [reference_code_length(corpus, text) for text in texts]
        for corpus in TRAINING_TEXTS.values()
    ]
    assert np.allclose(languages.code_lengths(pa.array(texts)), expected)


def test_trees_contain_all_ngrams_and_probabilities_sum_to_one(examples):
    ngram_count = language_id.count_ngrams(examples, 3).count()
    assert isinstance(
        LanguageModel.fit(examples, max_grams=ngram_count - 1), JoinedLanguageModel
    )
    trees = LanguageModel.fit(examples, max_grams=ngram_count).trees.values()
    assert (
        sum(len(level.grams) - 1 for tree in trees for level in tree.levels)
        == ngram_count
    )
    for context in (b"abc", b"\xff\xff\xff", b"qq ", b"zzz"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert all(
            np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)
            for tree in trees
        )


def test_word_seen_once_in_large_corpus_is_not_pruned(spark):
    rows = [("aa", "abc " * 50_000 + "quixotry"), ("zz", "zed")]
    predictions = LanguageModel.fit(table(spark, rows, EXAMPLE_SCHEMA)).identify(
        create_text_df(spark, ["quixotry"])
    )
    expected_bits = pytest.approx(reference_code_length([rows[0][1]], "quixotry"))
    assert tuple(predictions.select("lang_pred", "code_bits").first()) == (
        "aa",
        expected_bits,
    )


@pytest.mark.parametrize(("order", "max_grams"), [(0, 1), (3, 320), (6, 320)])
def test_predictions_match_when_model_exceeds_size_limit(
    cramped, monkeypatch, order, max_grams
):
    monkeypatch.setattr(language_id, "GROUP_CODE_LENGTHS", 200)
    rows = [
        (language, text) for language, texts in TRAINING_TEXTS.items() for text in texts
    ]
    examples = table(cramped, rows, EXAMPLE_SCHEMA)
    texts = [*EDGE_CASE_TEXTS, "ab", "ab", "zéz", prose(random.Random(5), 50, "abcéz")]
    documents = add_conflicting_columns(
        create_text_df(cramped, texts), "score", "group"
    ).withColumns(
        {
            "seen": F.timestamp_seconds("doc_id"),
            "tags": F.create_map("doc_id", F.array("text")),
        }
    )
    model = LanguageModel.fit(examples, order, max_grams)
    actual = sorted(model.identify(documents, keep_text=True).collect())
    expected = sorted(
        LanguageModel.fit(examples, order).identify(documents, True).collect()
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row.asDict()) == list(expected_row.asDict())
        assert actual_row[:-2] == expected_row[:-2]
        np.testing.assert_allclose(
            *np.array([actual_row[-2:], expected_row[-2:]], float), rtol=1e-9
        )
    expected_bits = min(
        reference_code_length(corpus, texts[-1], order)
        for corpus in TRAINING_TEXTS.values()
    )
    assert actual[-1]["code_bits"] == pytest.approx(expected_bits)
    assert model.identify(documents.limit(0)).isEmpty()


def test_scores_full_text_and_marks_texts_without_letters_undetermined(
    spark, languages
):
    mixed_text = prose(RNG, 100_000, "abc") + prose(RNG, 200_000, "céz")
    texts = [None, "", "12 😀 ?!", "abba cab", "zéz", mixed_text]
    actual = collect_by_key(
        languages.identify(
            add_conflicting_columns(create_text_df(spark, texts), "score")
        ),
        "doc_id",
    )
    assert [actual[n]["lang_pred"] for n in range(6)] == [
        "und",
        "und",
        "und",
        "aa",
        "zz",
        "zz",
    ]
    assert [round(actual[n]["score"], 2) for n in range(6)] == [0, 0, 0, 1, 1, 1]
    assert languages.identify(create_text_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("rows", "answer"), [([("b", "same"), ("a", "same")], ("a", 0.5)), ([], ("und", 0))]
)
@pytest.mark.parametrize("bound", [{}, {"max_grams": 0}])
def test_ties_break_alphabetically_and_empty_model_returns_undetermined(
    spark, rows, answer, bound
):
    model = LanguageModel.fit(table(spark, rows, EXAMPLE_SCHEMA), **bound)
    predictions = model.identify(create_text_df(spark, ["some"] * 2)).select(
        "lang_pred", "score"
    )
    assert predictions.collect() == [answer] * 2


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = collect_rows(
        predicted_languages(spark, sample_dir).where("held_out").join(labels, "doc_id")
    )
    assert len(held_out) > 200
    assert np.mean([row["lang"] == row["lang_pred"] for row in held_out]) >= 0.98
