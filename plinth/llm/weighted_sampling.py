"""Improved consistent weighted sampling (Ioffe, 2010) for a batch of weighted sets within a task.

The probability that two sets produce the same sample equals their weighted Jaccard similarity.
"""

from functools import lru_cache

import numpy as np

from plinth.kernels.ragged import counts_to_offsets
from plinth.llm.arrays import mix64

# Width of each of the three disjoint hash bit fields used to look up an element's three random variables.
_FIELD_BITS = 14
_ELEMENTS_PER_BATCH = 1024


def weighted_samples(
    hashes: np.ndarray,
    weights: np.ndarray,
    set_sizes: np.ndarray,
    n_samples: int,
    seed: int,
) -> np.ndarray:
    """Return ``n_samples`` hashed samples for each non-empty set.

    ``hashes`` and ``weights`` hold the concatenated elements of all sets.
    """
    r_table, log_c_table, beta_table = _draw_random_variables(n_samples, seed)
    table_indices = [
        (hashes >> _FIELD_BITS * i).astype(np.int64) % (1 << _FIELD_BITS)
        for i in range(3)
    ]
    log_weights = np.log(weights).astype(np.float32)[:, None]
    columns = np.arange(n_samples)
    sampled_indices, sampled_t = np.zeros((2, len(set_sizes), n_samples), np.int64)
    offsets = counts_to_offsets(set_sizes).tolist()
    for set_index, (set_start, set_end) in enumerate(zip(offsets, offsets[1:])):
        min_log_a = np.full(n_samples, np.inf, np.float32)
        for start in range(set_start, set_end, _ELEMENTS_PER_BATCH):
            batch = slice(start, min(start + _ELEMENTS_PER_BATCH, set_end))
            r = r_table[table_indices[0][batch]]
            log_c = log_c_table[table_indices[1][batch]]
            beta = beta_table[table_indices[2][batch]]
            t = np.floor(log_weights[batch] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            argmin = log_a.argmin(axis=0)
            is_new_min = log_a[argmin, columns] < min_log_a
            min_log_a[is_new_min] = log_a[argmin, columns][is_new_min]
            sampled_indices[set_index, is_new_min], sampled_t[set_index, is_new_min] = (
                start + argmin[is_new_min],
                t[argmin, columns][is_new_min],
            )
    return hashes[sampled_indices] ^ mix64(sampled_t)


@lru_cache(maxsize=1)
def _draw_random_variables(
    n_samples: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    shape = (1 << _FIELD_BITS, n_samples)
    r, c = (rng.standard_gamma(2, shape, np.float32) for _ in range(2))
    return r, np.log(c), rng.random(shape, np.float32)
