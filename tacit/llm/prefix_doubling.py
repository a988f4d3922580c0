"""Distributed prefix doubling to find candidate suffixes that share their first ``length`` bytes with another.

Spark sorts and ranks the suffixes by a short initial prefix. Each round then pairs a position's rank with the rank at
an offset that doubles every round, and sorts and re-ranks the pairs (Manber and Myers, 1993). A position is dropped
once its rank is unique, and iteration stops at the target length. Only positions that a candidate suffix depends on
are processed.

Sorts are range-partitioned with the position as the last key to avoid skew: a prefix that occurs in a third of all
texts is spread over a third of the tasks. Runs of equal keys that cross a partition boundary are merged afterwards,
using the first and last row of each partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.llm import batches
from tacit.llm.tables import store_with_metrics

# Maximum number of bytes compared directly in the first sort. Sort cost depends far more on row count than on row
# size, and halving the width doubles the row count.
INITIAL_PREFIX_WIDTH = 128

_POSITIONS_PER_BATCH = 1 << 16
_RUNS_PER_TASK = 1 << 36


def find_repeated_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Return the ``node`` and ``position`` of each candidate suffix that shares its first ``length`` bytes with another.

    ``texts`` must have a unique ``node``, a binary ``text``, and ``starts``, the distinct offsets of the candidate
    suffixes, each at least ``length`` bytes from the end.
    """
    widths = [length]
    while widths[0] > INITIAL_PREFIX_WIDTH:
        widths.insert(0, -(-widths[0] // 2))
    offsets = [next_width - width for width, next_width in zip(widths, widths[1:])]

    schema = "node long, position int, rounds int, prefix binary"
    ranks, may_have_ties = _rank_suffixes(
        texts.mapInArrow(partial(_build_initial_prefixes, widths[0], offsets), schema),
        ["prefix"],
    )
    for round_index, offset in enumerate(offsets):
        if not may_have_ties:
            break
        heads = ranks.filter(
            F.getbit("rounds", F.lit(round_index)) == 1
        ).withColumnRenamed("rank", "head")
        tails = ranks.select(
            "node",
            (F.col("position") - offset).alias("position"),
            F.col("rank").alias("tail"),
        )
        ranks, may_have_ties = _rank_suffixes(
            heads.join(tails, ["node", "position"]), ["head", "tail"]
        )
    return ranks.select("node", "position")


def _build_initial_prefixes(
    width: int, offsets: list[int], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``width``-byte prefix at each position that the candidate suffixes depend on.

    ``rounds`` is a bitmask in which bit n is set if the position must be re-ranked in round n.
    """
    for batch in batches.iter_text_slices(rows):
        data, text_offsets = batches.strings_to_buffer(batch["text"])
        positions_by_round = [
            batch["starts"].flatten().to_numpy()
            + np.repeat(text_offsets[:-1], batch["starts"].value_lengths())
        ]
        for offset in reversed(offsets):
            positions_by_round.insert(
                0, np.union1d(positions_by_round[0], positions_by_round[0] + offset)
            )
        round_masks = np.zeros(len(data), np.int32)
        for round_index, positions in enumerate(positions_by_round[1:]):
            round_masks[positions] |= 1 << round_index
        for start in range(0, len(positions_by_round[0]), _POSITIONS_PER_BATCH):
            positions = positions_by_round[0][start : start + _POSITIONS_PER_BATCH]
            text_indices = np.searchsorted(text_offsets, positions, "right") - 1
            prefixes = sliding_window_view(data, width)[positions].ravel()
            yield pa.record_batch(
                {
                    "node": batch["node"].take(text_indices),
                    "position": (positions - text_offsets[text_indices]).astype(
                        np.int32
                    ),
                    "rounds": round_masks[positions],
                    "prefix": batches.buffer_to_strings(
                        prefixes, np.arange(len(positions) + 1) * width
                    ),
                }
            )


def _rank_suffixes(suffixes: DataFrame, keys: list[str]) -> tuple[DataFrame, bool]:
    """Return the suffixes with duplicate keys, with the keys replaced by a ``rank``, and whether any ties may remain."""
    sort_keys = [*keys, "node", "position"]
    sorted_df = suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = sorted_df.select(
        "node", "position", "rounds", F.struct(*keys).alias("key")
    )
    schema = f"node long, position int, rounds int, rank long, tied boolean, border {dict(sorted_df.dtypes)['key']}"
    ranked, metrics = store_with_metrics(
        sorted_df.mapInArrow(_rank_partition, schema), rows=F.count("*")
    )

    boundaries = (
        ranked.filter(F.col("border").isNotNull())
        .groupBy("border")
        .agg(F.collect_set("rank").alias("ranks"))
    )
    boundaries = boundaries.filter(F.size("ranks") > 1)
    rank_mapping = boundaries.select(
        F.explode("ranks").alias("rank"), F.array_min("ranks").alias("joined")
    )
    ranked = ranked.join(F.broadcast(rank_mapping), "rank", "left").filter(
        F.col("tied") | F.col("joined").isNotNull()
    )
    return (
        ranked.select(
            "node", "position", "rounds", F.coalesce("joined", "rank").alias("rank")
        ),
        metrics["rows"] > 1,
    )


def _rank_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition, keeping rows ``tied`` with a neighbour, plus the first and last rows with their keys."""
    rank = TaskContext.get().partitionId() * _RUNS_PER_TASK
    pending_row = None
    pending_is_tied = False
    is_first_batch = True
    for batch in rows:
        # Detecting a tie requires the next row, so carry the last row over to the next batch.
        batch = (
            batch if pending_row is None else pa.concat_batches([pending_row, batch])
        )
        if batch.num_rows > 1:
            key_fields = batch["key"].flatten()
            equals_next = np.array(
                reduce(
                    pc.and_, (pc.equal(field[:-1], field[1:]) for field in key_fields)
                )
            )
            ranks = rank + batches.lengths_to_offsets(~equals_next)
            is_tied = equals_next | np.append(pending_is_tied, equals_next[:-1])
            yield _build_ranked_batch(
                batch[:-1],
                ranks[:-1],
                is_tied,
                is_first_batch & (np.arange(len(is_tied)) == 0),
            )
            rank = ranks[-1]
            pending_is_tied = equals_next[-1]
            is_first_batch = False
        pending_row = batch[-1:]
    if pending_row is not None:
        yield _build_ranked_batch(
            pending_row, np.array([rank]), np.array([pending_is_tied]), np.array([True])
        )


def _build_ranked_batch(
    batch: pa.RecordBatch,
    ranks: np.ndarray,
    is_tied: np.ndarray,
    is_boundary: np.ndarray,
) -> pa.RecordBatch:
    boundary_keys = batch["key"].take(
        pa.array(np.arange(batch.num_rows), mask=~is_boundary)
    )
    columns = {name: batch[name] for name in ("node", "position", "rounds")}
    return pa.record_batch(
        columns | {"rank": ranks, "tied": is_tied, "border": boundary_keys}
    ).filter(is_tied | is_boundary)
