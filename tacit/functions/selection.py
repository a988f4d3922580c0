"""Exact top-k search by dot product for one shard of users against one block of items.

Items are scanned in tiles by descending norm. A score cannot exceed the product of the two norms (Cauchy-Schwarz),
so a user is pruned as soon as that bound falls below their k-th best score. Each tile is prefiltered in float32,
with a margin for rounding error, and the remaining candidates are scored and ranked in float64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Number of scores computed per batch; small enough to fit in the CPU cache.
BATCH_CELLS = 200_000
INITIAL_TILE_SIZE = 128
MAX_TILE_SIZE = 2_048

# Rounding error of a float64 dot product, relative to the product of the norms.
FLOAT64_TOLERANCE = 1e-14

# Relative float32 error per rounding operation, set to twice the worst case.
FLOAT32_TOLERANCE = 2.0**-23

IndexPairs = tuple[np.ndarray, np.ndarray]


def tie_tolerance(decimals: int | None) -> float:
    """Return the maximum difference between two scores that can still rank as a tie."""
    return 0.0 if decimals is None else 10.0**-decimals


def to_rank_keys(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    """Convert scores to ranking keys, rounding to ``decimals`` if given."""
    return scores if decimals is None else scores.round(decimals)


def rowwise_dot(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike a matrix product, results are bit-identical regardless of batching."""
    return np.einsum("nk,nk->n", users, items)


def score_index_pairs(
    users: np.ndarray, items: np.ndarray, pairs: IndexPairs
) -> np.ndarray:
    """Compute ``rowwise_dot`` for the given (user, item) index pairs, copying only one batch of rows at a time."""
    scores = np.empty(len(pairs[0]))
    batch_size = max(1, BATCH_CELLS // users.shape[1])
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = rowwise_dot(users[pairs[0][batch]], items[pairs[1][batch]])
    return scores


def select_top_k_unseen(
    users: np.ndarray,
    items: np.ndarray,
    k: np.ndarray,
    seen: IndexPairs,
    floor: np.ndarray,
    ceiling: np.ndarray,
    decimals: int | None = None,
) -> IndexPairs:
    """Return the user and item indices of each user's top-k unseen items, sorted by user and then by rank.

    Args:
        users: User vectors, one per row.
        items: Item vectors, one per row. Ties are broken by the lower row index.
        k: Number of items to return for each user.
        seen: User and item indices of the pairs to exclude.
        floor: Per-user ranking key below which items may be skipped.
        ceiling: Per-user ranking key for early termination: once ``k`` items exceed it, they are returned.
        decimals: Rank by scores rounded to this many decimals.
    """
    limits = np.minimum(k, len(items))
    user_order = seen[0].argsort()
    seen = seen[0][user_order], seen[1][user_order]
    user_indices = [np.empty(0, int)]
    item_indices = [np.empty(0, int)]
    for limit in np.unique(limits[limits > 0]):
        mask = limits == limit
        seen_mask = mask[seen[0]]
        group_seen = (mask.cumsum() - 1)[seen[0][seen_mask]], seen[1][seen_mask]
        top_items = _find_top_k_items(
            users[mask], items, limit, group_seen, floor[mask], ceiling[mask], decimals
        )
        user_indices.append(
            np.flatnonzero(mask).repeat(np.count_nonzero(top_items >= 0, axis=1))
        )
        item_indices.append(top_items[top_items >= 0])
    order = np.concatenate(user_indices).argsort(kind="stable")
    return np.concatenate(user_indices)[order], np.concatenate(item_indices)[order]


def _find_top_k_items(
    users: np.ndarray,
    items: np.ndarray,
    k: int,
    seen: IndexPairs,
    floor: np.ndarray,
    ceiling: np.ndarray,
    decimals: int | None,
) -> np.ndarray:
    """Return the indices of each user's top ``k`` items, padded with -1. ``seen`` must be sorted by user."""
    top_keys = np.full((len(users), k), -np.inf)
    top_items = np.full((len(users), k), -1)
    user_norms = np.linalg.norm(users, axis=1)
    item_norms = np.linalg.norm(items, axis=1)
    users_f32, user_exponents = _scale_to_float32(users, axis=1)
    norms_f32 = np.linalg.norm(users_f32, axis=1)
    for tile in _iter_item_tiles(item_norms, k):
        upper_bound = user_norms * item_norms[tile].max()
        slack = FLOAT64_TOLERANCE * upper_bound + tie_tolerance(decimals)
        cutoff = np.maximum(top_keys[:, -1], floor) - slack
        # If all of a user's keys in this tile are zero, only an item with a lower index can enter a full top-k list.
        can_skip = (
            (upper_bound <= tie_tolerance(decimals) / 4)
            & (top_keys[:, -1] >= 0)
            & (top_items[:, -1] < tile[0])
        )
        active = np.flatnonzero(
            (np.minimum(upper_bound, ceiling) >= cutoff) & ~can_skip
        )
        if not len(active):
            continue

        tile_f64 = items[tile]
        tile_f32, tile_exponent = _scale_to_float32(tile_f64)
        max_error = (
            FLOAT32_TOLERANCE
            * (users.shape[1] + 4)
            * norms_f32
            * np.linalg.norm(tile_f32, axis=1).max()
        )
        with np.errstate(over="ignore"):
            cutoff, slack = np.ldexp(
                [cutoff, slack], -user_exponents - tile_exponent
            ).clip(-1e30, 1e30)
        cutoff = (cutoff - max_error).astype(np.float32)
        slack = (slack + 2 * max_error).astype(np.float32)
        candidates = []
        for rows, scores in _iter_unseen_scores(
            users_f32, tile_f32, active, _get_seen_in_tile(seen, tile, len(items))
        ):
            batch_rows, columns = _contenders(
                users[rows], tile_f64, scores, cutoff[rows], slack[rows], k, decimals
            )
            candidates.append((rows[batch_rows], tile[columns]))
        pairs = tuple(map(np.concatenate, zip(*candidates)))
        _merge_top_k(
            top_keys,
            top_items,
            *pairs,
            to_rank_keys(score_index_pairs(users, items, pairs), decimals),
        )
    return top_items


def _scale_to_float32(
    vectors: np.ndarray, axis: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Scale vectors by powers of two to magnitudes below 1, and return them as float32 along with the exponents."""
    exponents = np.frexp(np.abs(vectors).max(axis=axis, keepdims=True))[1]
    return np.ldexp(vectors, -exponents).astype(np.float32), exponents.ravel()


def _get_seen_in_tile(
    seen: IndexPairs, tile: np.ndarray, item_count: int
) -> IndexPairs:
    """Return the seen pairs whose item is in the tile, with item indices relative to the tile."""
    item_to_column = np.full(item_count, -1)
    item_to_column[tile] = np.arange(len(tile))
    in_tile = np.flatnonzero((item_to_column >= 0)[seen[1]])
    return seen[0][in_tile], item_to_column[seen[1][in_tile]]


def _iter_item_tiles(norms: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Yield item indices by descending norm in tiles of increasing size, sorted by index within each tile.

    The first tile also includes the lowest-index items, which win the tie-break when all of a user's scores are equal.
    """
    order = np.lexsort((-norms, np.arange(len(norms)) >= 2 * k))
    start = 0
    while start < len(order):
        stop = start + max(min(start, MAX_TILE_SIZE), INITIAL_TILE_SIZE, 4 * k)
        yield np.sort(order[start:stop])
        start = stop


def _iter_unseen_scores(
    users: np.ndarray, tile_vectors: np.ndarray, active: np.ndarray, seen: IndexPairs
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of active user indices and their scores against a tile, with seen pairs masked to ``-inf``."""
    user_to_row = np.full(len(users), -1)
    user_to_row[active] = np.arange(len(active))
    is_active = user_to_row[seen[0]] >= 0
    rows = user_to_row[seen[0][is_active]]
    columns = seen[1][is_active]
    transposed = np.ascontiguousarray(tile_vectors.T)
    batch_size = max(1, BATCH_CELLS // len(tile_vectors))
    for start in range(0, len(active), batch_size):
        batch = active[start : start + batch_size]
        scores = users[batch] @ transposed
        seen_slice = slice(*rows.searchsorted([start, start + batch_size]))
        scores[rows[seen_slice] - start, columns[seen_slice]] = -np.inf
        yield batch, scores


def _contenders(
    users: np.ndarray,
    items: np.ndarray,
    scores: np.ndarray,
    bar: np.ndarray,
    slack: np.ndarray,
    k: int,
    decimals: int | None,
) -> IndexPairs:
    """Return the row and column indices of scores that meet the cutoff ``bar`` and may be in their row's top ``k``."""
    is_candidate = scores >= bar[:, None]
    rows, columns = np.divmod(np.flatnonzero(is_candidate), len(items))
    overflow_rows = np.flatnonzero(np.bincount(rows) > 2 * k)
    if not len(overflow_rows):
        return rows, columns
    kth_score = np.partition(scores[overflow_rows], -k, axis=1)[:, -k]
    is_candidate[overflow_rows] = (
        scores[overflow_rows] >= (kth_score - slack[overflow_rows])[:, None]
    )

    # Rescore rows with many near-ties so that rounding error in the matrix product does not decide the ranking.
    tied = overflow_rows[np.count_nonzero(is_candidate[overflow_rows], axis=1) > 2 * k]
    keys = np.where(
        is_candidate[tied],
        to_rank_keys(np.einsum("nk,mk->nm", users[tied], items), decimals),
        -np.inf,
    )
    is_candidate[tied] = False
    is_candidate[tied[:, None], np.argsort(-keys, axis=1, kind="stable")[:, :k]] = True
    return np.divmod(np.flatnonzero(is_candidate), len(items))


def _merge_top_k(
    top_keys: np.ndarray,
    top_items: np.ndarray,
    rows: np.ndarray,
    new_items: np.ndarray,
    new_keys: np.ndarray,
) -> None:
    """Merge new candidates into the top-k lists in place. ``rows`` must be sorted in ascending order."""
    if not len(rows):
        return
    changed, starts, inverse, counts = np.unique(
        rows, return_index=True, return_inverse=True, return_counts=True
    )
    k = top_keys.shape[1]
    shape = len(changed), k + counts.max()
    all_keys = np.full(shape, -np.inf)
    all_items = np.full(shape, -1)
    all_keys[:, :k], all_items[:, :k] = top_keys[changed], top_items[changed]
    positions = k + np.arange(len(rows)) - starts[inverse]
    all_keys[inverse, positions], all_items[inverse, positions] = new_keys, new_items
    order = np.lexsort((all_items, -all_keys), axis=1)[:, :k]
    top_keys[changed], top_items[changed] = np.take_along_axis(
        all_keys, order, 1
    ), np.take_along_axis(all_items, order, 1)
