"""Find token n-grams repeated across pages, using a suffix array of the concatenated tokens."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskgate.llm.texts import Words, factorize, window_hashes


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the suffix array and each entry's interval id. An interval is a range of suffixes that
    share those tokens. Tokens must be non-negative, and ``depth`` must be at least 2.
    """
    ranks, prefix_len = tokens.astype(np.int64) + 1, 1
    while True:
        step = min(prefix_len, depth - prefix_len)
        rank_pairs = ranks * (ranks.max(initial=0) + 1)
        rank_pairs[:-step] += ranks[step:]
        suffixes = np.argsort(rank_pairs)
        intervals = np.cumsum(np.diff(rank_pairs[suffixes], prepend=-1) > 0)
        prefix_len += step
        if prefix_len >= depth:
            return suffixes, intervals
        ranks[suffixes] = intervals


@dataclass(frozen=True)
class TokenStream:
    """The concatenated words of multiple pages, with a separator token after each block.

    A *run* is an n-gram of ``run_tokens`` tokens within one page. Any longer repeat is a chain of
    overlapping runs, so suffixes only need to be sorted to that depth.
    """

    blocks: pa.Array
    row_of_block: np.ndarray
    block_of: np.ndarray
    tokens: np.ndarray
    page_of: np.ndarray
    starts_run: np.ndarray
    run_hashes: np.ndarray
    run_tokens: int

    @classmethod
    def of(
        cls, texts: pa.Array, page_ids: np.ndarray, run_tokens: int
    ) -> "TokenStream":
        """Concatenate texts with one block per line. Rows with equal ``page_ids`` are one page."""
        lines = pc.split_pattern(texts, "\n")
        blocks = pc.list_flatten(lines)
        row_of_block = pc.list_parent_indices(lines).to_numpy()
        words = Words.of(blocks)
        block_idx = np.repeat(np.arange(len(blocks)), words.counts + 1)
        tokens = np.zeros(len(block_idx), np.int64)
        hashes = np.zeros(len(block_idx), np.uint64)
        word_pos = np.arange(len(words.ids)) + words.text_of
        tokens[word_pos], hashes[word_pos] = words.ids + 1, words.hashes()

        row_idx = row_of_block[block_idx]
        starts_run = (
            row_idx == np.append(row_idx, np.full(run_tokens - 1, -1))[run_tokens - 1 :]
        )
        page_idx = factorize(page_ids)[0][row_idx]
        run_hashes = window_hashes(hashes, run_tokens).view(np.int64)
        return cls(
            blocks,
            row_of_block,
            block_idx,
            tokens,
            page_idx,
            starts_run,
            run_hashes,
            run_tokens,
        )

    def repeated_runs(self, min_pages: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and page counts of runs in at least ``min_pages`` distinct pages."""
        suffixes, intervals = build_suffix_array(self.tokens, self.run_tokens)
        is_candidate = self.starts_run[suffixes] & (
            np.bincount(intervals)[intervals] >= min_pages
        )
        suffixes = suffixes[is_candidate]
        intervals = intervals[is_candidate]
        page_counts = self._pages_by_label(intervals, suffixes)[intervals]
        is_selected = (page_counts >= min_pages) & (np.diff(intervals, prepend=0) > 0)
        return self.run_hashes[suffixes[is_selected]], page_counts[is_selected]

    def pages_containing(self, query_hashes: np.ndarray) -> np.ndarray:
        """Count the distinct pages that contain each of the given runs."""
        return self._pages_by_label(*self._occurrences(query_hashes), len(query_hashes))

    def covered_share(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the fraction of each block's words covered by any of the given runs."""
        _, starts = self._occurrences(query_hashes)
        is_covered = np.zeros(len(self.tokens), bool)
        for shift in range(self.run_tokens):
            is_covered[starts + shift] = True
        covered_counts = np.bincount(
            self.block_of[is_covered & (self.tokens > 0)], minlength=len(self.blocks)
        )
        return covered_counts / np.maximum(self.block_words(), 1)

    def block_words(self) -> np.ndarray:
        """Return the number of words in each block."""
        return np.bincount(self.block_of) - 1

    def _occurrences(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query_idx = (
            pc.index_in(self.run_hashes, pa.array(query_hashes, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        starts = np.flatnonzero((query_idx >= 0) & self.starts_run)
        return query_idx[starts].astype(np.int64), starts

    def _pages_by_label(
        self, labels: np.ndarray, starts: np.ndarray, min_length: int = 0
    ) -> np.ndarray:
        n_pages = self.page_of.max() + 1
        _, distinct_pairs = factorize(labels * n_pages + self.page_of[starts])
        return np.bincount(distinct_pairs // n_pages, minlength=min_length)
