"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The method is Learn then Test (Angelopoulos, Bates, Candès, Jordan and Lei, 2021). All rule
cutoffs tighten together over a sequence of levels that is fixed before any label is seen, so every
labelled document serves as holdout data. In each stratum, levels are tested from lenient to strict
with an exact binomial bound, stopping at the first failure. Fixed-sequence testing corrects for
multiple levels, and a Bonferroni correction accounts for multiple strata.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.llm.binomial import clopper_pearson_upper_bound
from riskgate.llm.corpus import left_join_null_safe, read_corpus_table
from riskgate.llm.texts import (
    Words,
    as_bytes,
    count_per_segment,
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
)
from riskgate.operators.skew import fits_broadcast
from riskgate.session import materialize

SIGNAL_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_text_lines long, n_capitals long"
)
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose ratio of two signals is beyond a cutoff.

    Cutoffs are geometrically spaced from ``lenient`` at level 1 to ``strict`` at the last level.
    """

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoffs(self, n_levels: int) -> list[float]:
        """Return the cutoff for each level, starting at level 1."""
        return np.geomspace(self.lenient, self.strict, n_levels).tolist()

    def levels_passed(self, n_levels: int) -> Column:
        """Return the strictest level a document passes. An undefined ratio passes every level."""
        ratio = F.try_divide(self.numerator, self.denominator)
        is_upper_bound = self.lenient > self.strict
        failed_cutoffs = F.filter(
            F.lit(self.cutoffs(n_levels)),
            lambda cutoff: ratio > cutoff if is_upper_bound else ratio < cutoff,
        )
        return n_levels - F.size(failed_cutoffs)


RULES = (
    Rule("symbols_per_word", "n_symbols", "n_words", 1.0, 0.02),
    Rule("duplicate_line_share", "n_dup_lines", "n_text_lines", 0.9, 0.3),
    Rule("repeated_word_share", "n_repeat_words", "n_words", 0.5, 0.3),
    Rule("capital_share", "n_capitals", "word_chars", 0.6, 0.15),
    Rule("long_words", "word_chars", "n_words", 15.0, 8.0),
    Rule("short_words", "word_chars", "n_words", 2.0, 3.5),
)


@dataclass(frozen=True)
class RiskPolicy:
    """False rejection tolerance and calibration settings for the quality rules.

    With probability ``confidence`` over the labelled sample, simultaneously for all strata, the
    rules reject at most ``max_false_rejection`` of the good documents that pass the base checks.
    This assumes that labelled documents are randomly sampled within each stratum.

    A stratum may have too few labels for any level to pass. With ``pool_sparse_strata``, such
    strata are tested together, and the guarantee holds for their union. Without it, or if the pool
    is still too small, the rules reject nothing in those strata.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    pool_sparse_strata: bool = True
    rules: tuple[Rule, ...] = RULES
    levels: int = 16

    def levels_passed(self) -> Column:
        """Return the strictest level where a document passes all rules. Level 0 always passes."""
        rule_levels = (rule.levels_passed(self.levels) for rule in self.rules)
        return F.array_min(F.array(F.lit(self.levels), *rule_levels))


def with_quality_signals(documents: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add the ``SIGNAL_SCHEMA`` columns for each full ``text``; all are 0 if it is null or empty.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` counts
    words in repeated trigrams, and ``n_capitals`` counts the letters A to Z.
    """
    return map_texts(documents, _compute_signals, SIGNAL_SCHEMA, keep_text=keep_text)


def fails_base_checks() -> Column:
    """Flag documents whose signals show they are too short or repetitive to keep at any level."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def calibrate(signals: DataFrame, labels: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Choose a level for each ``stratum`` in ``signals``, including the null stratum.

    Of the levels that pass the test, select the one that misclassifies the fewest labelled
    documents, preferring the more lenient on a tie. Each row contains the ``level``, the rules'
    ``cutoffs``, the certified ``risk_bound`` and a ``pooled`` flag. ``labels.quality`` is 1 for
    good and 0 for bad. Other values and null ids are ignored, and conflicting labels resolve to
    good.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    levels_passed = F.when(~fails_base_checks(), policy.levels_passed())
    label_counts = materialize(
        signals.groupBy("doc_id")
        .agg(
            F.min(policy.stratum).alias("stratum"), F.min(levels_passed).alias("passed")
        )
        .join(doc_labels, "doc_id", "left")
        .groupBy("stratum", "passed")
        .agg(
            F.count_if(F.isnotnull("passed") & (F.col("quality") == 1)).alias("good"),
            F.count_if(F.isnotnull("passed") & (F.col("quality") == 0)).alias("bad"),
        )
    )
    strata = label_counts.groupBy("stratum").agg(F.sum("good").alias("labelled"))
    alpha = (1 - policy.confidence) / max(1, strata.count())
    min_good_labels = math.log(alpha) / math.log1p(-policy.max_false_rejection)
    is_pooled = F.lit(policy.pool_sparse_strata) & (F.col("labelled") < min_good_labels)
    group_key = F.struct(
        is_pooled.alias("pooled"), F.when(~is_pooled, F.col("stratum")).alias("own")
    )
    stratum_groups = strata.select("stratum", F.to_json(group_key), is_pooled).toDF(
        "member", "group", "pooled"
    )

    group_levels = (
        label_counts.join(stratum_groups, F.col("stratum").eqNullSafe(F.col("member")))
        .where(F.isnotnull("passed"))
        .groupBy("group", "passed")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .groupBy("group")
        .applyInPandas(
            lambda group_counts: choose_level(group_counts, policy, alpha),
            "group string, level int, risk_bound double, cutoffs map<string, double>",
        )
    )
    stratum_levels = stratum_groups.withColumnRenamed("member", "stratum").join(
        group_levels, "group", "left"
    )
    return stratum_levels.drop("group").fillna(0, ["level", "risk_bound"])


def apply_quality_rules(
    signals: DataFrame, calibration: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Add ``level``, ``risk_bound``, ``base_failed`` and ``kept`` columns to ``signals``.

    Rows are evaluated independently, including duplicates. A ratio equal to a cutoff passes. Strata
    missing from the calibration are subject to the base checks only. Existing columns with the same
    names are overwritten, and empty input gives empty output.
    """
    stratum_levels = calibration.select("stratum", "level", "risk_bound")
    passes_rules = policy.levels_passed() >= F.coalesce("level", F.lit(0))
    return left_join_null_safe(
        signals, stratum_levels, {"stratum": F.col(policy.stratum)}
    ).withColumns(
        {
            "base_failed": fails_base_checks(),
            "kept": ~fails_base_checks() & passes_rules,
        }
    )


def filter_quality_documents(
    documents: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Calibrate the rules and return the documents that pass, with all columns unchanged.

    Texts are read twice to avoid shuffling them. Null and empty texts fail the base checks.
    """
    input_cols = ["doc_id", policy.stratum, "text"]
    holdout = _blank_unlabelled_texts(documents.select(*input_cols), labels)
    calibration = calibrate(with_quality_signals(holdout), labels, policy)
    passthrough = F.struct("*").dropFields("text").alias("others")
    signals = with_quality_signals(
        documents.select(*input_cols, passthrough), keep_text=True
    )
    accepted = apply_quality_rules(signals, calibration, policy).where("kept")
    return accepted.select(
        *(
            F.col("text") if name == "text" else F.col("others")[name].alias(name)
            for name in documents.columns
        )
    )


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes its language's calibrated rules."""
    policy = RiskPolicy()
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    signals = materialize(with_quality_signals(documents))
    calibration = calibrate(
        signals, read_corpus_table(spark, data_dir, "labels"), policy
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(signals, calibration, policy).select(
        "doc_id", *signal_cols, "base_failed", "kept", "level", "risk_bound"
    )


def _blank_unlabelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Set ``text`` to null for unlabelled documents, unless finding them would require a shuffle.

    Calibration ignores these texts but needs their rows, since every stratum counts towards the
    Bonferroni correction and is assigned a level.
    """
    labelled_ids = labels.select("doc_id")
    if not fits_broadcast(labelled_ids):
        return documents
    labelled = documents.join(F.broadcast(labelled_ids), "doc_id", "left_semi")
    unlabelled = documents.drop("text").join(
        F.broadcast(labelled_ids), "doc_id", "left_anti"
    )
    return labelled.unionByName(unlabelled, allowMissingColumns=True)


def _compute_signals(texts: pa.Array) -> list[np.ndarray]:
    words, (data, offsets) = Words.of(texts), flatten_bytes(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in as_bytes(texts)
    ]
    return [
        words.counts,
        np.diff(sizes_to_offsets(word_lengths)[sizes_to_offsets(words.counts)]),
        count_per_segment(is_symbol[data], offsets),
        np.array([len(lines) - len(set(lines)) for lines in lines_per_text]),
        count_per_segment(words.in_repeated_window(3), sizes_to_offsets(words.counts)),
        np.array([len(lines) for lines in lines_per_text]),
        count_per_segment((data >= ord("A")) & (data <= ord("Z")), offsets),
    ]


def choose_level(
    label_counts: pd.DataFrame, policy: RiskPolicy, error: float
) -> pd.DataFrame:
    """Choose a stratum's level by fixed-sequence testing, given label counts by levels passed."""
    n_good = int(label_counts.good.sum())
    n_bad = int(label_counts.bad.sum())
    valid_levels = [(n_bad, 0, 0.0)]
    for level in range(1, policy.levels + 1):
        rejected = label_counts.passed < level
        false_rejects = int(label_counts.good[rejected].sum())
        false_accepts = int(label_counts.bad[~rejected].sum())
        risk_bound = clopper_pearson_upper_bound(false_rejects, n_good, error)
        if risk_bound > policy.max_false_rejection:
            break
        valid_levels.append((false_rejects + false_accepts, level, risk_bound))
    _, level, risk_bound = min(valid_levels)
    cutoffs = {
        rule.name: rule.cutoffs(policy.levels)[level - 1]
        for rule in policy.rules
        if level
    }
    row = {
        "group": label_counts.group[0],
        "level": level,
        "risk_bound": risk_bound,
        "cutoffs": cutoffs,
    }
    return pd.DataFrame([row])
