"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the (weight, rank)
quadrant. A dart hits a set if it falls below its element's weight. Each dart is assigned to one
signature coordinate, which keeps the hit with the minimum rank. Two sets match in a coordinate
with probability equal to their weighted Jaccard similarity.

The weight axis is split into regions of doubling width, and each region into unit-area cells along
the rank axis, so only low-rank cells are visited. A signature of k coordinates for n elements takes
about n + k log k steps instead of n * k.
"""

import math
from itertools import accumulate

import numpy as np

from riskgate.llm.texts import splitmix64, expand_runs

SETS_PER_BATCH = 64
# Poisson(1) CDF scaled to 64 bits: a cell has more than n darts if its hash is >= threshold n.
_POISSON_CDF_THRESHOLDS = [
    np.uint64(cdf * 2**64)
    for cdf in accumulate(1 / math.e / math.factorial(count) for count in range(16))
]


def dart_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    n_hashes: int,
    seed: int = 0,
) -> np.ndarray:
    """Compute a signature of ``n_hashes`` 32-bit values for each set delimited by ``offsets``.

    Sets must be non-empty. Elements are 64-bit hashes and must be distinct within a set. Weights
    must be positive, and the algorithm is fastest when most of them are at least 1.
    """
    signatures = np.empty((len(offsets) - 1, n_hashes), np.int32)
    elements = elements ^ splitmix64(np.array([seed]))
    for start in range(0, len(signatures), SETS_PER_BATCH):
        batch_offsets = offsets[start : start + SETS_PER_BATCH + 1]
        batch = slice(batch_offsets[0], batch_offsets[-1])
        ranks = _min_ranks(
            elements[batch], weights[batch], np.diff(batch_offsets), n_hashes
        )
        signatures[start : start + len(ranks)] = splitmix64(
            ranks.view(np.uint64)
        ).astype(np.int32)
    return signatures


def _min_ranks(
    elements: np.ndarray, weights: np.ndarray, set_sizes: np.ndarray, n_hashes: int
) -> np.ndarray:
    set_idx = np.repeat(np.arange(len(set_sizes)), set_sizes)
    # This rank limit yields enough hits to fill every coordinate with probability about 6/7.
    rank_limits = n_hashes * (math.log(n_hashes) + 2) / np.bincount(set_idx, weights)

    element_idx, exponent = expand_runs(np.ceil(np.log2(weights + 1)).astype(np.int64))
    set_idx = set_idx[element_idx]
    widths = np.exp2(exponent)
    region_hashes = splitmix64(elements[element_idx] + exponent.view(np.uint64))
    hit_thresholds = (weights[element_idx] + 1 - widths) / widths * 2**16

    min_ranks = np.full((len(set_sizes), n_hashes), np.inf)
    active_regions = np.arange(len(set_idx))
    while len(active_regions):
        region, cell = expand_runs(
            np.ceil(
                rank_limits[set_idx[active_regions]] * widths[active_regions]
            ).astype(np.int64)
        )
        region = active_regions[region]
        cell_hashes = splitmix64(region_hashes[region] + cell.view(np.uint64))
        for dart_idx, threshold in enumerate(_POISSON_CDF_THRESHOLDS):
            active_cells = np.flatnonzero(cell_hashes >= threshold)
            if not len(active_cells):
                break
            region = region[active_cells]
            cell = cell[active_cells]
            cell_hashes = cell_hashes[active_cells]
            darts = splitmix64(cell_hashes + np.uint64(dart_idx)).view(np.int64)
            ranks = (cell + (darts & 0xFFFFFFFF) / 2**32) / widths[region]
            ranks[(darts >> 32) & 0xFFFF >= hit_thresholds[region]] = np.inf
            coordinates = ((darts >> 48) & 0xFFFF) * n_hashes >> 16
            np.minimum.at(
                min_ranks.reshape(-1), set_idx[region] * n_hashes + coordinates, ranks
            )
        is_incomplete = min_ranks.max(axis=1) >= rank_limits
        active_regions = active_regions[is_incomplete[set_idx[active_regions]]]
        rank_limits = rank_limits * 2
    return min_ranks
