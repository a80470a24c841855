"""Array work on texts inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskgate.llm.corpus import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Working arrays take some tens of bytes per byte of text, and are fastest while they fit a cache.
CHUNK_BYTES = 2**20


def text_or_empty(name: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def word_count(text: str = "text") -> Column:
    """The number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def map_texts(
    frame: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    text: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Replace a text column by the columns of ``schema``, which ``compute`` makes from texts.

    ``compute`` sees whole texts, null ones as empty, and returns one array per new column. New
    columns replace those of the same name, and all others pass through.
    """
    added = StructType.fromDDL(schema)
    kinds = [to_arrow_type(field.dataType) for field in added]
    kept = frame.drop(*added.names, *([] if keep_text else [text])).columns
    inputs = frame.select(*map(quoted, kept), text_or_empty(text))
    inputs = inputs.toDF(*(f"_{place}" for place in range(len(kept) + 1)))
    result = StructType([*inputs.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            *passed, texts = chunk.columns
            made = [
                pa.array(values, kind) for values, kind in zip(compute(texts), kinds)
            ]
            yield pa.record_batch([*passed, *made], names=result.names)

    return inputs.mapInArrow(run, result).toDF(*kept, *added.names)


def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that their last column holds about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        if batch.num_rows:
            filled = (
                np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy()) // CHUNK_BYTES
            )
            edges = [0, *(np.flatnonzero(np.diff(filled)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start) for start, end in zip(edges, edges[1:])
            )
        pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Each text as a ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets that delimit consecutive runs of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive runs of the given sizes, each item's run and its place in that run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each pair of neighbouring offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's number by first appearance, and the distinct values in that order."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit values one to one onto random-looking ones, by the SplitMix64 output function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """An order-sensitive hash of the ``width`` values from each place, padded with zeros."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for place, factor in enumerate(splitmix64(np.arange(width)) | np.uint64(1)):
        combined += padded[place : place + len(hashes)] * factor
    return splitmix64(combined)


@dataclass(frozen=True)
class Words:
    """The words of some texts in a row. A word is a run of anything but ASCII white space.

    ``ids`` index ``vocabulary``, so equal ids are equal words. ``text_of`` names each word's text.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    text_of: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of them null."""
        split = pc.ascii_split_whitespace(texts)
        pieces = pc.list_flatten(split)
        is_word = pc.binary_length(pieces).to_numpy() > 0
        encoded = pc.dictionary_encode(pieces)
        text_of = pc.list_parent_indices(split).to_numpy()[is_word]
        ids = encoded.indices.to_numpy()[is_word].astype(np.int64)
        return cls(
            ids, encoded.dictionary, text_of, np.bincount(text_of, minlength=len(texts))
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is the same in every task."""
        digests = map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary))
        return np.fromiter(digests, np.uint64, len(self.vocabulary))[self.ids]

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Whether each word lies in a window of ``width`` words that its text holds twice."""
        starts = max(0, len(self.ids) - width + 1)
        window = self.text_of[:starts]
        for shift in range(width):
            if starts and int(window.max()) >= 2**62 // len(self.vocabulary):
                window, _ = factorize(window)
            window = window * len(self.vocabulary) + self.ids[shift : shift + starts]
        whole = np.flatnonzero(self.text_of[:starts] == self.text_of[width - 1 :])
        window, _ = factorize(window[whole])
        repeated = whole[np.bincount(window)[window] > 1]
        covered = np.zeros(len(self.ids), bool)
        for shift in range(width):
            covered[repeated + shift] = True
        return covered
