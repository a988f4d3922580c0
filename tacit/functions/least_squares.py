"""Batched least-squares solvers, where each vector has its own small linear system ``A x = b``."""

from collections.abc import Iterator

import numpy as np

from tacit.settings import ENTRY_LIMIT

# Element count of a batch's largest temporary array: small enough to fit in the CPU cache, and large enough that
# threads rarely contend for the GIL.
BATCH_CELLS = 500_000

# A coordinate descent sweep works on one coordinate's slice of the batch at a time, so its batches can be larger.
SWEEP_CELLS = 2_000_000


def iter_padded_batches(
    lengths: np.ndarray, mask: np.ndarray, rank: int, form_systems: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch the ragged lists selected by ``mask`` by similar length, so each batch needs only one matrix product.

    Yields the indices of the lists in a batch and, for each list, the indices of its elements in the flattened
    values, padded with -1. The padded width depends only on the list's own length. If ``form_systems`` is set,
    batches are sized to fit one square matrix per list.
    """
    starts = np.cumsum(lengths) - lengths
    widths = np.ceil(1.5 ** np.ceil(np.log(lengths) / np.log(1.5)) + 1e-9).astype(
        np.int64
    )
    for width in np.unique(widths[mask]):
        bucket = np.flatnonzero(mask & (widths == width))
        batch_size = max(
            1,
            (BATCH_CELLS // max(rank, width) if form_systems else SWEEP_CELLS // width)
            // rank,
        )
        offsets = np.arange(width)
        for batch_start in range(0, len(bucket), batch_size):
            batch = bucket[batch_start : batch_start + batch_size]
            yield batch, np.where(
                offsets < lengths[batch, None], starts[batch, None] + offsets, -1
            )


def weighted_outer_sums(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of the outer products ``y y'`` of the vectors in each list."""
    return (vectors * weights[..., None]).swapaxes(-1, -2) @ vectors


def weighted_vector_sums(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of the vectors in each list."""
    return (weights[:, None, :] @ vectors)[:, 0]


def solve_coordinate_descent(
    a: np.ndarray, b: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Run one Gauss-Seidel sweep, setting each coordinate in order to its minimiser, clipped to ``ENTRY_LIMIT``.

    A coordinate without a finite minimiser keeps its initial value.
    """
    x = start.copy()
    with np.errstate(all="ignore"):
        for f in range(x.shape[1]):
            x[:, f] = 0.0
            optimum = (b[:, f] - np.einsum("nk,nk->n", a[:, f], x)) / a[:, f, f]
            x[:, f] = np.where(
                np.isfinite(optimum),
                optimum.clip(-ENTRY_LIMIT, ENTRY_LIMIT),
                start[:, f],
            )
    return x


def solve_coordinate_descent_matrix_free(
    neighbours: np.ndarray,
    w: np.ndarray,
    curvature: np.ndarray,
    c: np.ndarray,
    gram: np.ndarray,
    reg: float,
    start: np.ndarray,
) -> np.ndarray:
    """Run ``solve_coordinate_descent`` without forming the system matrices, in O(pairs * factors) time.

    Each list's matrix is ``sum(curvature * y y') + c * gram + reg * I`` over its ``neighbours`` ``y``, and its
    right-hand side is ``sum(w * y)``. Pair scores are updated incrementally after each coordinate update.
    """
    x = start.copy()
    scores = (neighbours @ start[..., None])[..., 0]
    rhs = weighted_vector_sums(neighbours, w)
    with np.errstate(all="ignore"):
        for f, y in enumerate(np.ascontiguousarray(neighbours.transpose(2, 0, 1))):
            weighted_y = curvature * y
            residual = (
                rhs[:, f]
                - np.einsum("nk,nk->n", weighted_y, scores)
                - c * (x @ gram[f])
                - reg * x[:, f]
            )
            optimum = x[:, f] + residual / (
                np.einsum("nk,nk->n", weighted_y, y) + c * gram[f, f] + reg
            )
            x[:, f] = np.where(
                np.isfinite(optimum),
                optimum.clip(-ENTRY_LIMIT, ENTRY_LIMIT),
                start[:, f],
            )
            scores += y * (x[:, f] - start[:, f])[:, None]
    return x


def solve_exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve each system exactly, falling back to the minimum-norm solution for singular systems."""
    try:
        return np.linalg.solve(a, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        return (np.linalg.pinv(a, hermitian=True) @ b[..., None])[..., 0]
