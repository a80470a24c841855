"""Near-duplicate detection using DartMinHash signatures, LSH banding and exact verification.

Each text is represented as a multiset of word shingles, and two texts are linked if their weighted
Jaccard similarity reaches the threshold. Duplicate classes are the connected components of that
graph. Exact duplicates are first collapsed to one representative. Representatives whose signatures
match in a whole band are candidates, and only their shingles are shuffled for exact comparison.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.llm.corpus import left_join_null_safe, read_corpus_table
from riskgate.llm.darts import dart_signatures
from riskgate.llm.similar_sets import SetLinker
from riskgate.llm.texts import (
    Words,
    map_texts,
    factorize,
    sizes_to_offsets,
    splitmix64,
    text_or_empty,
    expand_runs,
    window_hashes,
)
from riskgate.operators.selection import first_per_group
from riskgate.operators.skew import skew_join, broadcast_or_skew_join
from riskgate.session import materialize, materialize_job_result


@dataclass(frozen=True)
class NearDuplicateFinder:
    """Near-duplicate search. The defaults miss under 1 in 10,000 pairs exactly at the threshold.

    Words are compared without normalization. A text shorter than a shingle forms a single shingle,
    so all null, empty and blank texts are duplicates of each other. Rows that share a ``doc_id``
    are one document, which can match on any of its texts. Texts are never truncated. The threshold
    is inclusive, other columns are ignored, and empty input returns no rows.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    seed: int = 0
    slice_sets: int = SetLinker.slice_sets

    def signatures(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``signature`` and its total weight, ``n_shingles``."""
        return map_texts(documents, self._sign, "signature array<int>, n_shingles long")

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return one row per non-null ``doc_id``, with its ``class_id`` and ``class_size``.

        ``class_id`` is the lowest id in the class. A document without duplicates is a singleton.
        """
        ids = documents.select(F.col("doc_id").cast("long")).dropna().distinct()
        return ids.join(self._duplicates(documents), "doc_id", "left").select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
        )

    def keep_one_per_class(self, documents: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the lowest id in each class with all columns unchanged.

        If several rows have that id, one whose text sorts first is kept. Rows with a null id cannot
        be distinguished from their duplicates, so all of them are kept.
        """
        doc_id = F.col("doc_id").cast("long").alias("doc_id")
        repeated_ids = documents.groupBy(doc_id).count().where("count > 1").dropna()
        keep_flags = (
            self._duplicates(documents)
            .where(F.col("doc_id") != F.col("class_id"))
            .select("doc_id", F.lit(False).alias("stays"))
            .union(repeated_ids.select("doc_id", F.lit(True)))
            .groupBy("doc_id")
            .agg(F.every("stays").alias("stays"))
        )
        keyed_docs = documents.select(doc_id, F.struct("*").alias("document"))
        flagged = left_join_null_safe(
            keyed_docs, keep_flags, {"doc_id": F.col("doc_id")}
        )
        first_rows = first_per_group(
            flagged.where("stays"), ["doc_id"], ["document.text"]
        )
        return flagged.where(F.isnull("stays")).union(first_rows).select("document.*")

    def _duplicates(self, documents: DataFrame) -> DataFrame:
        """Return the class assignments of documents in classes of two or more."""
        texts = documents.select(
            F.col("doc_id").cast("long").alias("node"), text_or_empty()
        ).dropna()
        components = materialize_job_result(
            documents.sparkSession, lambda: self._components(texts)
        )
        class_stats = components.groupBy("component").agg(
            F.min("node").alias("class_id"), F.count("*").alias("class_size")
        )
        labeled = skew_join(components, class_stats, ["component"], "node")
        return labeled.select(F.col("node").alias("doc_id"), "class_id", "class_size")

    def _components(self, texts: DataFrame) -> DataFrame:
        digest = F.unhex(F.substring(F.sha2("text", 256), 1, 32))
        band_starts = range(1, self.bands * self.band_size + 1, self.band_size)
        band_hashes = F.array(
            *(
                F.xxhash64(F.slice("signature", start, self.band_size))
                for start in band_starts
            )
        )
        signatures = self.signatures(texts.withColumn("digest", digest))
        signatures = materialize(
            signatures.select(
                "node", "digest", "n_shingles", band_hashes.alias("bands")
            )
        )
        representatives = materialize(
            signatures.groupBy(
                "digest", F.col("n_shingles").alias("size"), "bands"
            ).agg(F.min("node").alias("node"), F.count("*").alias("copies"))
        )
        duplicate_digests = representatives.where("copies > 1").select(
            "digest", F.col("node").alias("original")
        )
        exact_duplicates = skew_join(
            signatures, duplicate_digests, ["digest"], "node"
        ).select("node", "original")

        linker = SetLinker(self.threshold, self.slice_sets)
        members = linker.members(
            representatives.select("node", "size", F.explode("bands").alias("bucket"))
        )
        candidates = broadcast_or_skew_join(
            texts, members.select("node").distinct(), ["node"], "node"
        )
        shingles = materialize(
            map_texts(candidates, self._unit_shingles, "tokens array<long>")
        )
        return linker.components(members, shingles, known=exact_duplicates)

    def _sign(self, texts: pa.Array) -> list:
        n_hashes, (shingles, counts, offsets) = (
            self.bands * self.band_size,
            self._shingles(texts),
        )
        values = dart_signatures(
            shingles, counts, offsets, n_hashes, self.seed
        ).reshape(-1)
        signatures = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * n_hashes, values
        )
        return [signatures, np.diff(sizes_to_offsets(counts)[offsets])]

    def _unit_shingles(self, texts: pa.Array) -> list[pa.Array]:
        """Emit one token per shingle occurrence, so unweighted Jaccard equals weighted Jaccard."""
        shingles, counts, offsets = self._shingles(texts)
        shingle_idx, occurrence_idx = expand_runs(counts)
        tokens = shingles[shingle_idx].view(np.int64) + occurrence_idx
        return [pa.ListArray.from_arrays(sizes_to_offsets(counts)[offsets], tokens)]

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, their counts, and the per-text offsets."""
        words = Words.of(texts)
        padded_lengths = np.maximum(words.counts, self.shingle_words)
        starts = sizes_to_offsets(padded_lengths)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padding_before = starts - sizes_to_offsets(words.counts)
        padded_hashes[np.arange(len(words.ids)) + padding_before[words.text_of]] = (
            words.hashes()
        )

        text_idx, positions = expand_runs(padded_lengths - self.shingle_words + 1)
        salts = splitmix64(np.arange(len(texts)))
        hashes = window_hashes(padded_hashes, self.shingle_words)[
            starts[text_idx] + positions
        ]
        shingle_ids, salted_hashes = factorize(hashes ^ salts[text_idx])
        # Ids are assigned in order of first appearance, so each text's range starts at the id of
        # its first shingle.
        offsets = np.append(shingle_ids[positions == 0], len(salted_hashes))
        return (
            salted_hashes ^ np.repeat(salts, np.diff(offsets)),
            np.bincount(shingle_ids),
            offsets,
        )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes, using five-word shingles at similarity 0.8."""
    return NearDuplicateFinder().classes(
        read_corpus_table(spark, data_dir, "documents")
    )
