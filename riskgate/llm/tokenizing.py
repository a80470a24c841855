"""Encode documents to SentencePiece token ids and decode them, in one pass without a shuffle.

The ``sentencepiece`` package is only used to read the model file on the driver. Tasks split texts
into spans wherever a pair of adjacent bytes occurs in no piece, since all Viterbi paths must
converge there. Long spans are streamed. Short spans, mostly single words, repeat often, so each
worker caches their ids and reassembles the texts with vectorised operations.
"""

import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskgate.llm.corpus import read_corpus_table
from riskgate.llm.texts import as_bytes, flatten_bytes, map_texts, sizes_to_offsets
from riskgate.llm.viterbi import Segmenter, byte_pair_steps, unigram_steps

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
# About 40 MB per worker. Frequent words tend to appear early, so a full cache just stops growing.
MAX_CACHED_SPANS = 2**18
MAX_CACHED_BYTES = 32


@dataclass(frozen=True)
class PieceModel:
    """A lossless SentencePiece model: unigram or BPE, with byte fallback and no normalisation.

    Token ids match those of the ``sentencepiece`` package, with one exception: a literal U+2581 is
    encoded as byte tokens, whereas the package would lose it by converting it to a space.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    spellings: list[bytes]
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=str(path))
        probe_text = " A  ﬁ\t\U000e0001 "
        if model.decode(model.encode(probe_text)) != probe_text:
            raise ValueError(
                f"{path} normalises text or lacks byte fallback, so it is not lossless."
            )

        ids, scores, token_bytes = {}, {}, []
        for token_id in range(model.vocab_size()):
            piece = model.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            if model.is_byte(token_id):
                token_bytes.append(bytes.fromhex(piece[3:5]))
            elif model.is_unknown(token_id):
                token_bytes.append(UNKNOWN_TEXT.encode())
            elif model.is_control(token_id) or model.is_unused(token_id):
                token_bytes.append(b"")
            else:
                ids[piece], scores[piece] = token_id, model.get_score(token_id)
                token_bytes.append(piece.encode())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        prefix = " " if model.normalize("a").startswith(SPACE_MARKER) else ""
        return cls(ids, scores, byte_ids, token_bytes, prefix)

    def encode(self, documents: DataFrame, verify: bool = False) -> DataFrame:
        """Tokenize each full ``text``, replacing it with ``token_ids`` and ``n_tokens``.

        Null or empty text produces no ids, and strings such as ``<s>`` are treated as plain text.
        With ``verify``, ``round_trips`` indicates whether the ids decode to the original text.
        Existing columns with the same names are overwritten. Returns one row per input row, so
        empty input gives empty output.
        """
        # Workers reuse their copy of a broadcast value across tasks, so cache entries persist.
        codec = _Codec(self)
        cache = documents.sparkSession.sparkContext.broadcast({})

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts, cache.value)
            round_trip_checks = (
                [pc.equal(codec.decode(ids), texts.cast(pa.large_binary()))]
                if verify
                else []
            )
            return [ids, pc.list_value_length(ids), *round_trip_checks]

        schema = (
            "token_ids array<int>, n_tokens long" + ", round_trips boolean" * verify
        )
        return map_texts(documents, encode_batch, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into the ``text`` column.

        Null lists, and control, null and out-of-range ids, decode to the empty string. Invalid
        UTF-8 bytes are replaced with U+FFFD.
        """
        codec = _Codec(self)

        @F.arrow_udf("binary")
        def decode_batch(ids: pa.Array) -> pa.Array:
            return codec.decode(ids).cast(pa.binary())

        return encoded.withColumn(
            "text", F.make_valid_utf8(decode_batch("token_ids").cast("string"))
        )

    def segmenter(self) -> Segmenter:
        """Build the model's segmenter. If all scores are integers, they are BPE merge ranks."""
        is_bpe = all(score.is_integer() for score in self.scores.values())
        return Segmenter(
            self.scores, (byte_pair_steps if is_bpe else unigram_steps)(self.scores)
        )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return PieceModel.load().encode(documents, verify=True)


class _Codec:
    """Encodes and decodes Arrow arrays using lookup tables built lazily in each task."""

    def __init__(self, model: PieceModel):
        self._model = model

    def encode(self, texts: pa.Array, cache: dict[bytes, bytes]) -> pa.ListArray:
        prefixed = pc.utf8_replace_slice(texts, 0, 0, self._model.prefix)
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut_between[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        spans = pc.dictionary_encode(_binary_array(data, boundaries))
        ids_per_span = self._ids_of(as_bytes(spans.dictionary), cache)
        packed, packed_offsets = flatten_bytes(
            pa.array(ids_per_span, pa.large_binary()).take(spans.indices)
        )
        return pa.ListArray.from_arrays(
            packed_offsets[boundaries.searchsorted(offsets)] // 4, packed.view("<i4")
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        empty_token_id = len(self._model.spellings)
        flat_ids = pc.list_flatten(ids).fill_null(empty_token_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < empty_token_id), flat_ids, empty_token_id
        )
        data, token_offsets = flatten_bytes(self._spellings.take(flat_ids))
        token_counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = _binary_array(data, token_offsets[sizes_to_offsets(token_counts)])
        trimmed = pc.binary_replace_slice(texts, 0, len(self._model.prefix), "")
        return pc.if_else(pc.starts_with(texts, self._model.prefix), trimmed, texts)

    def _ids_of(self, spans: np.ndarray, cache: dict[bytes, bytes]) -> list[bytes]:
        """Look up or compute packed ids for distinct spans, caching short ones if there is room."""
        cached_ids = list(map(cache.get, spans))
        cache_misses = [span for span, ids in zip(spans, cached_ids) if not ids]
        short_spans = sorted(
            span for span in cache_misses if len(span) <= MAX_CACHED_BYTES
        )
        segmentations = self._segmenter.each(
            span.decode(errors="replace") for span in short_spans
        )
        computed_ids = dict(zip(short_spans, map(self._pack, segmentations)))
        if len(cache) < MAX_CACHED_SPANS:
            cache |= computed_ids
        for span in set(cache_misses) - computed_ids.keys():
            computed_ids[span] = self._pack(
                self._segmenter.stream(span.decode(errors="replace"))
            )
        return [ids or computed_ids[span] for span, ids in zip(spans, cached_ids)]

    def _pack(self, pieces: Iterable[str]) -> bytes:
        return b"".join(
            [self._packed_ids.get(piece) or self._in_bytes(piece) for piece in pieces]
        )

    def _in_bytes(self, character: str) -> bytes:
        return b"".join(
            _pack_uint32(self._model.byte_ids[byte]) for byte in character.encode()
        )

    @cached_property
    def _segmenter(self) -> Segmenter:
        return self._model.segmenter()

    @cached_property
    def _packed_ids(self) -> dict[str, bytes]:
        return {
            piece: _pack_uint32(token_id) for piece, token_id in self._model.ids.items()
        }

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self._model.spellings, b""], pa.large_binary())

    @cached_property
    def _is_cut_between(self) -> np.ndarray:
        """Mask of splittable byte pairs: the second starts a character and no piece spans both."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._model.ids), np.uint8
        )
        is_boundary[piece_bytes[:-1], piece_bytes[1:]] = False
        return is_boundary.reshape(-1)


def _pack_uint32(value: int) -> bytes:
    return value.to_bytes(4, "little")


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
