"""Tests for source mixing: target sizes, sampling rates and document resampling."""

import re
from collections import Counter

import pytest

from riskgate.llm.mixing import (
    mix_sources,
    mixed_word_counts,
    compute_sampling_rates,
    source_sizes,
    with_cyclic_weights,
)
from riskgate.llm.texts import word_count
from riskgate.sqltext import load_sql
from tests.compare import (
    assert_same_rows,
    column,
    get_physical_plan,
    collect_rows,
    run_duckdb_query,
)
from tests.llm.samples import table, add_conflicting_columns

SOURCE_TEXT_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(cramped):
    # Of 1,800 words, source a is capped at 200. Its excess then pushes b past its cap of 600.
    sources = [
        ("a", 100, 6),
        ("b", 300, 3),
        ("c", 700, 1),
        ("mute", 0, 9),
        (None, 100, None),
    ]
    rates_df = compute_sampling_rates(
        table(cramped, sources, "source string, source_size long, weight int")
    )
    targets = dict(rates_df.select("source", "target").collect())
    assert targets == {"a": 200, "b": 600, "c": 1_000, "mute": 0, None: 0}


def test_weights_cycle_in_code_point_order_with_nulls_last(cramped):
    names = ["", "B", "a", "￮", "😀", None]
    rows = [
        (0, name, text)
        for name in names
        for text in (None, "", " x\ty\xa0z ", "w " * 200_000)
    ]
    sizes = source_sizes(table(cramped, rows, SOURCE_TEXT_SCHEMA), word_count())
    actual = {
        source: values for source, *values in with_cyclic_weights(sizes).collect()
    }
    assert actual == {
        name: [200_002, weight] for name, weight in zip(names, [5, 2, 1] * 2)
    }


def test_replicates_by_integer_part_of_rate_and_samples_fractional_part(cramped):
    rates = {"hot": 1.25, None: 2.0, "thin": 0.5, "none": 0.0} | {
        str(n): 1.0 for n in range(30)
    }
    rates_df = table(cramped, rates.items(), "source string, rate double")
    rows = [(doc_id, "hot" if doc_id < 2_000 else "thin") for doc_id in range(3_000)]
    rows += [(-1, None), (-1, None), (-2, "none"), (-3, "unplanned"), (None, "7")]
    documents = add_conflicting_columns(
        table(cramped, rows, SOURCE_TEXT_SCHEMA), "rate", "col"
    )

    mixed = mix_sources(documents, rates_df)
    copies = Counter(row["doc_id"] for row in collect_rows(mixed))
    upsampled, downsampled = (
        Counter(copies[n] for n in ids) for ids in (range(2_000), range(2_000, 3_000))
    )
    assert mixed.columns == documents.columns
    assert upsampled == pytest.approx({1: 1_500, 2: 500}, abs=60)
    assert downsampled == pytest.approx({0: 500, 1: 500}, abs=50)
    assert [copies[doc_id] for doc_id in (-1, -2, -3, None)] == [4, 0, 0, 1]

    docs_with_id = documents.dropna(subset="doc_id").repartition(3)
    same_seed_ids, new_seed_ids = (
        column(mix_sources(docs_with_id, rates_df, seed), "doc_id") for seed in (0, 1)
    )
    assert Counter([*same_seed_ids, None]) == copies and same_seed_ids != new_seed_ids


def test_sample_mix_matches_reference_sql_and_uses_no_python_udfs(spark, sample_dir):
    mixed = mixed_word_counts(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixed))
    assert_same_rows(
        collect_rows(mixed), run_duckdb_query(sample_dir, load_sql("mixed_word_counts"))
    )
