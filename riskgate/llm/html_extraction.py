"""Main-text extraction that detects each host's boilerplate from text repeated across its pages.

Pages are parsed into text blocks and shuffled once, by host. Large hosts are split across several
shards, and their counts remain exact. If a host has text outside marked articles, each shard's
suffix array counts all of its token runs (n-grams), and the host-wide totals are sent back to the
shards that contain them. Blocks covered by repeated runs are removed, and unique blocks are kept.

Inside marked articles only runs found in most of the host's pages matter, so a host with no other
text needs fewer counts. Each shard reports the runs that locally reach half the required share.
Less than half of a frequent run's pages can go unreported, so the runs whose reported counts sum to
half the threshold include all frequent ones. All shards then count only those candidates.

Repetition cannot identify a reader's comment, a one-off advert or anything on a host's only page,
so elements that the markup itself declares as non-content are excluded from the token stream.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.llm.corpus import read_corpus_table
from riskgate.llm.html_blocks import extract_content_blocks
from riskgate.llm.suffix_array import TokenStream
from riskgate.llm.texts import as_bytes, map_texts, sizes_to_offsets
from riskgate.operators.skew import broadcast_or_skew_join

HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"
SHARD_KEYS = ["host", "shard"]
REPORT_SCHEMA = "host string, shards long, needed long, run long, pages long"
RUN_COUNT_SCHEMA = "host string, shard long, run long, pages long"


@dataclass(frozen=True)
class MainTextExtractor:
    """Configurable boilerplate remover. The two shard limits affect task size only, not results.

    A block is repeated if runs of ``run_tokens`` tokens, each found in at least ``min_pages``
    pages, cover ``min_cover`` of its words. It is *template* if those runs are in
    ``template_share`` of the host's pages, and *rotating*, like a teaser or an advert, if they are
    in ``rotating_share``.

    Template blocks are removed. So are rotating blocks, unless they make up most of the remaining
    text, which means the page duplicates another. The same rule then applies to all other repeated
    blocks, regardless of host size. Articles quote each other, so a block inside a marked article
    is removed only if it is in ``article_share`` of the pages (at least ``min_article_pages``) and
    such blocks make up less than half of the article.
    """

    run_tokens: int = 8
    min_cover: float = 0.6
    min_pages: int = 3
    min_article_pages: int = 8
    article_share: float = 0.9
    template_share: float = 0.6
    rotating_share: float = 0.02
    shard_pages: int = 256
    shard_bytes: int = 2**24

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract the main text for each row of ``page_id``, ``url`` and ``html``.

        ``text`` has one block per line, and is empty for null or empty HTML. ``n_chars`` is its
        length, and ``n_repeated_blocks`` counts the blocks removed as repeats. Rows with the same
        ``page_id``, including null, count as one page. Pages with no parsable host are grouped as
        one host. Pages are never truncated, other columns are ignored, and empty input returns no
        rows.
        """
        shards = self._sharded(pages)
        local_counts = shards.applyInArrow(
            lambda shard: self._report(shard), REPORT_SCHEMA
        )
        candidates = (
            _sum_page_counts(local_counts)
            .where("run IS NULL OR 2 * pages >= needed")
            .drop("pages")
        )
        run_counts = shards.cogroup(_replicate_to_shards(candidates)).applyInArrow(
            lambda shard, runs: self._count(shard, runs), RUN_COUNT_SCHEMA
        )
        host_total = F.sum("pages").over(Window.partitionBy("host", "run"))
        frequent_runs = run_counts.withColumn("pages", host_total).where(
            F.col("pages") >= self._fewest_pages
        )
        id_schema = pages.select("page_id", "url").schema.toDDL()
        cleaned = shards.cogroup(frequent_runs.groupBy(SHARD_KEYS)).applyInArrow(
            lambda shard, runs: self._clean(shard, runs),
            f"{id_schema}, text string, n_repeated_blocks long",
        )
        n_chars = F.length("text").cast("long").alias("n_chars")
        return cleaned.select("page_id", "url", "text", n_chars, "n_repeated_blocks")

    @property
    def _fewest_pages(self) -> int:
        return min(self.min_pages, self.min_article_pages)

    def _sharded(self, pages: DataFrame) -> GroupedData:
        host = F.coalesce(
            F.lower(F.regexp_extract("url", HOST_PATTERN, 1)), F.lit("")
        ).alias("host")
        pages = pages.select(
            "page_id", "url", host, F.xxhash64("page_id").alias("page"), "html"
        )
        large_hosts = (
            pages.groupBy("host")
            .agg(
                F.ceil(F.sum(F.octet_length("html")) / self.shard_bytes).alias(
                    "by_size"
                ),
                F.ceil(F.count("*") / self.shard_pages).alias("by_rows"),
                F.count_distinct("page").alias("host_pages"),
            )
            .select(
                "host", F.greatest("by_size", "by_rows").alias("shards"), "host_pages"
            )
            .where("shards > 1")
        )
        blocks = map_texts(
            pages, _extract_blocks, "text string, marked boolean", text="html"
        )
        return (
            broadcast_or_skew_join(
                blocks, large_hosts, ["host"], "page", "left", shaped_like=pages
            )
            .fillna(1, ["shards"])
            .withColumn("shard", F.pmod("page", "shards"))
            .repartition(*SHARD_KEYS)
            .groupBy(SHARD_KEYS)
        )

    def _report(self, pages: pa.Table) -> pa.Table:
        """Return the runs that reach half of this shard's share of the in-article page threshold.

        A shard with text outside marked articles adds a null run to request a count of all runs.
        """
        n_shard_pages, n_host_pages = _page_counts(pages)
        threshold = max(
            self.min_article_pages, math.ceil(self.article_share * n_host_pages)
        )
        stream = self._stream(pages)
        runs, counts = stream.repeated_runs(
            -(-threshold * n_shard_pages // (2 * n_host_pages))
        )
        if stream.block_words()[~pages["marked"].to_numpy()[stream.row_of_block]].any():
            runs = pa.concat_arrays([pa.array(runs), pa.nulls(1, pa.int64())])
            counts = np.append(counts, 0)
        host_metadata = {
            "host": pages["host"][0],
            "shards": pages["shards"][0],
            "needed": threshold,
        }
        host_columns = {
            name: pa.repeat(value, len(runs)) for name, value in host_metadata.items()
        }
        return pa.table({**host_columns, "run": runs, "pages": counts})

    def _count(self, pages: pa.Table, candidates: pa.Table) -> pa.Table:
        """Count the pages in this shard that contain each candidate run."""
        if not len(pages) or not len(candidates):
            runs = counts = np.zeros(0, np.int64)
        elif candidates["run"].null_count:
            min_pages = self._fewest_pages if pages["shards"][0].as_py() == 1 else 1
            runs, counts = self._stream(pages).repeated_runs(min_pages)
        else:
            runs = candidates["run"].to_numpy()
            counts = self._stream(pages).pages_containing(runs)
        key_source = pages if len(pages) else candidates
        key_columns = {
            name: pa.repeat(key_source[name][0], len(runs)) for name in SHARD_KEYS
        }
        return pa.table({**key_columns, "run": runs, "pages": counts}).filter(
            counts > 0
        )

    def _clean(self, pages: pa.Table, runs: pa.Table) -> pa.Table:
        result = pages.select(["page_id", "url", "text"])
        if not len(pages) or not len(runs):
            return result.append_column("n_repeated_blocks", pa.repeat(0, len(pages)))
        stream = self._stream(pages)
        is_boilerplate = self._boilerplate(stream, pages, runs)
        n_kept, n_removed = (
            np.bincount(stream.row_of_block[mask], minlength=len(pages))
            for mask in (~is_boilerplate, is_boilerplate)
        )
        blocks = pa.ListArray.from_arrays(
            sizes_to_offsets(n_kept), stream.blocks.filter(~is_boilerplate)
        )
        result = result.set_column(2, "text", pc.binary_join(blocks, "\n"))
        return result.append_column("n_repeated_blocks", pa.array(n_removed))

    def _boilerplate(
        self, stream: TokenStream, pages: pa.Table, runs: pa.Table
    ) -> np.ndarray:
        """Return a mask of the blocks to remove, given the host-wide page count of each run."""
        row_idx, word_counts, (_, n_host_pages) = (
            stream.row_of_block,
            stream.block_words(),
            _page_counts(pages),
        )

        def is_repeated(min_pages: int, share: float) -> np.ndarray:
            is_frequent = runs["pages"].to_numpy() >= max(
                min_pages, math.ceil(share * n_host_pages)
            )
            return (
                stream.covered_share(runs["run"].to_numpy()[is_frequent])
                >= self.min_cover
            )

        def select_if_minority(
            subset_mask: np.ndarray, total_mask: np.ndarray
        ) -> np.ndarray:
            return (
                subset_mask
                & (
                    2 * np.bincount(row_idx, word_counts * subset_mask)
                    < np.bincount(row_idx, word_counts * total_mask)
                )[row_idx]
            )

        in_article = pages["marked"].to_numpy()[row_idx]
        is_boilerplate = is_repeated(self.min_pages, self.template_share)
        # Remove widespread repeats first, so adverts are still stripped from a story that is
        # duplicated on a few pages.
        for share in (self.rotating_share, 0):
            is_boilerplate = is_boilerplate | select_if_minority(
                is_repeated(self.min_pages, share) & ~is_boilerplate, ~is_boilerplate
            )
        is_article_boilerplate = select_if_minority(
            is_repeated(self.min_article_pages, self.article_share), in_article
        )
        return np.where(in_article, is_article_boilerplate, is_boilerplate)

    def _stream(self, pages: pa.Table) -> TokenStream:
        texts = pages["text"].combine_chunks()
        return TokenStream.of(texts, pages["page"].to_numpy(), self.run_tokens)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page in the corpus."""
    return MainTextExtractor().extract(read_corpus_table(spark, data_dir, "pages"))


def _extract_blocks(pages: pa.Array) -> list[list]:
    parsed = [
        extract_content_blocks(html.decode(errors="replace"))
        for html in as_bytes(pages)
    ]
    return [
        ["\n".join(blocks) for blocks, _ in parsed],
        [marked for _, marked in parsed],
    ]


def _sum_page_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop("pages").columns).agg(
        F.sum("pages").alias("pages")
    )


def _replicate_to_shards(runs: DataFrame) -> GroupedData:
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    return runs.withColumn("shard", shard_ids).groupBy(SHARD_KEYS)


def _page_counts(pages: pa.Table) -> tuple[int, int]:
    """Return the distinct page counts of a shard and of its entire host."""
    n_shard_pages = pc.count_distinct(pages["page"]).as_py()
    return n_shard_pages, pages["host_pages"][0].as_py() or n_shard_pages
