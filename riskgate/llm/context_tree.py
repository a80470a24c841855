"""A static byte-level context tree for prediction by partial matching (PPM) code lengths.

Uses escape method C with exclusion (Cleary and Witten, 1984; Moffat, 1990). A *gram* is a byte and
its preceding context, packed into one integer with the predicted byte least significant.
"""

from dataclasses import dataclass

import numpy as np

# Appended to every sorted key array so that searchsorted always returns a valid index.
_SENTINEL_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ContextLevel:
    """The tree nodes for one context length.

    For each context, ``kinds`` is the number of distinct bytes seen and ``totals`` their total
    count. An escape excludes those bytes, subtracting ``excluded`` from the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM statistics for one language; ``levels[n]`` holds the contexts of n bytes."""

    levels: tuple[ContextLevel, ...]

    @classmethod
    def from_counts(
        cls, orders: np.ndarray, grams: np.ndarray, counts: np.ndarray, max_order: int
    ) -> "ContextTree":
        """Build a tree from distinct grams. Every suffix of each gram must also be present."""
        levels = []
        for order in range(max_order + 1):
            rows = np.flatnonzero(orders == order)
            rows = rows[np.argsort(grams[rows])]
            contexts, context_idx = np.unique(grams[rows] >> 8, return_inverse=True)
            suffix_counts = np.zeros(len(rows))
            if levels:
                prev_level = levels[-1]
                suffix_counts = prev_level.counts[
                    prev_level.grams.searchsorted(_gram_suffix(grams[rows], order))
                ]
            context_stats = [
                np.bincount(context_idx, weights, len(contexts) + 1)
                for weights in (counts[rows], None, suffix_counts)
            ]
            keys = np.append(grams[rows], _SENTINEL_KEY)
            levels.append(
                ContextLevel(
                    keys,
                    np.append(counts[rows], 0),
                    np.append(contexts, _SENTINEL_KEY),
                    *context_stats
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each full-length gram's last byte, including escapes."""
        probs = np.ones(len(grams))
        excluded_counts = np.zeros(len(grams))
        n_excluded_symbols = np.zeros(len(grams))
        pending = np.ones(len(grams), bool)
        for order, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(pending)
            suffixes = _gram_suffix(grams[rows], order + 1)
            context_idx = level.contexts.searchsorted(suffixes >> 8)
            has_context = level.contexts[context_idx] == suffixes >> 8
            rows = rows[has_context]
            suffixes = suffixes[has_context]
            context_idx = context_idx[has_context]

            gram_idx = level.grams.searchsorted(suffixes)
            is_escape = level.grams[gram_idx] != suffixes
            n_symbols = level.kinds[context_idx]
            denominator = level.totals[context_idx] - excluded_counts[rows] + n_symbols
            probs[rows] *= (
                np.where(is_escape, n_symbols, level.counts[gram_idx]) / denominator
            )
            excluded_counts[rows], n_excluded_symbols[rows], pending[rows] = (
                level.excluded[context_idx],
                n_symbols,
                is_escape,
            )
        probs[pending] /= 256 - n_excluded_symbols[pending]
        return -np.log2(probs)


def _gram_suffix(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & (256**length - 1)
