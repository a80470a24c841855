"""Tests for SentencePiece parity, encode/decode round trips and streaming lookahead."""

import math
import os
import random
from functools import cache
from itertools import cycle, islice

import pytest
from sentencepiece import SentencePieceProcessor

from riskgate.llm.tokenizing import DEFAULT_MODEL, PieceModel, encoded_documents
from riskgate.llm.viterbi import Segmenter, unigram_steps
from tests.compare import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_text_df,
    prose,
    table,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def package() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def pieces() -> PieceModel:
    return PieceModel.load()


def test_token_ids_match_sentencepiece_and_round_trip(spark, pieces, package):
    rng = random.Random(11)
    vocabulary = list(pieces.ids)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<s> <0x41> </s>",
        prose(rng, 20_000) * 12,
        "ab" * 20_000,
    ]
    texts += [" " * width + "x" + "-" * width + " " * width for width in range(40)]
    texts += ["".join(rng.choices(vocabulary, k=20)) for _ in range(2_000)]
    texts += ["".join(rng.choices("aen t=.", k=40)) for _ in range(2_000)]
    encoded = pieces.encode(
        add_conflicting_columns(create_text_df(spark, texts), "token_ids").coalesce(2)
    )
    actual = collect_by_key(pieces.decode(encoded), "doc_id")
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["token_ids"] == package.encode(text or ""), text
        assert actual[doc_id]["text"] == (text or "")
    assert pieces.decode(pieces.encode(create_text_df(spark, []))).isEmpty()


def test_decode_preserves_literal_space_marker_and_skips_invalid_ids(spark, pieces):
    assert (
        pieces.encode(create_text_df(spark, ["▁a ▁"]), verify=True).first().round_trips
    )
    letter_id = pieces.ids[" a"]
    lead_byte_id = pieces.byte_ids[0xC3]
    rows = [
        (0, None),
        (1, [1, letter_id, None, -5, 10**6, letter_id, 2]),
        (2, [lead_byte_id]),
    ]
    decoded = pieces.decode(table(spark, rows, "doc_id long, token_ids array<int>"))
    assert [row.text for row in decoded.orderBy("doc_id").collect()] == ["", "a a", "�"]


@pytest.mark.parametrize("text", ["the quick brown fox ", "a", " ", "international"])
def test_segmenter_has_bounded_lookahead_on_infinite_stream(pieces, text):
    segmenter = pieces.segmenter()
    consumed = []
    emitted = ""
    characters = (consumed.append(character) or character for character in cycle(text))
    for piece in islice(segmenter.stream(characters), 300):
        emitted += piece
        assert len(consumed) - len(emitted) <= 4 * segmenter.max_piece_length
    assert "".join(consumed).startswith(emitted)


def test_unigram_path_score_matches_exhaustive_search():
    rng = random.Random(12)
    vocabulary = {"a", "b"} | {
        "".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)
    }
    scores = {piece: -rng.uniform(1, 9) for piece in sorted(vocabulary)}
    score_step = unigram_steps(scores)

    @cache
    def best_score(text: str) -> float:
        prefixes = [
            text[:size] for size in range(1, 6) if size == 1 or text[:size] in scores
        ]
        return (
            max(
                score_step("", prefix) + best_score(text[len(prefix) :])
                for prefix in prefixes
            )
            if text
            else 0.0
        )

    for _ in range(300):
        text = "".join(rng.choices("ab?", [9, 9, 1], k=rng.randrange(60)))
        path = list(Segmenter(scores, score_step).stream(text))
        assert (
            "".join(path) == text
            and [*Segmenter(scores, score_step).each([text[:9], text])][1] == path
        )
        assert math.isclose(
            sum(score_step("", piece) for piece in path), best_score(text)
        )


def test_sample_encoding_matches_sentencepiece(spark, sample_dir, package):
    actual = collect_by_key(encoded_documents(spark, sample_dir), "doc_id")
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    for doc_id, text in documents.collect():
        assert (
            actual[doc_id]["token_ids"] == package.encode(text)
            and actual[doc_id]["round_trips"]
        )
