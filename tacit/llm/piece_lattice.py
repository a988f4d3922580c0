"""Viterbi word segmentation for SentencePiece models, using a lattice built with DataFrame operations.

Every substring up to the maximum piece length is joined to the piece table, the resulting edges are grouped by word,
and Spark's ``aggregate`` runs the Viterbi recursion over them. The character-level segmentation is the baseline and
needs no edges, so an edge's cost is relative to encoding its piece one character at a time:

- In a unigram model, the cost is a difference of log-probabilities, and costs are additive.
- In a BPE model, scores are merge ranks and cannot be summed. An edge's cost is the list of merges that build its
  piece, and a path's cost is the sorted union of those lists. BPE greedily applies the best remaining merge, so
  its result is the path with the lexicographically smallest list.

In both cases, the best path matches the segmentation produced by SentencePiece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tacit.frames import create_local_df
from tacit.joins import broadcast_or_skew_join

# Maximum word length in a lattice, in characters, and upper bound on piece ids. A *step* is a piece at an offset in a
# word, encoded as the integer (rank * WORD_LIMIT + start) * ID_LIMIT + id.
WORD_LIMIT, ID_LIMIT = 256, 1 << 24

# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# Sentinel that terminates every merge list, so a path with an additional merge sorts first.
_NO_MERGE = 2**63 - 1


@dataclass(frozen=True)
class SentencePieceModel:
    """Lookup tables for a unigram or BPE SentencePiece model without user-defined symbols.

    Attributes:
        proto: The serialised model, from which tasks load the text normaliser.
        ids: The id of each non-special piece.
        scores: The score of each non-special piece.
        byte_ids: The 256 byte-fallback ids used to encode unknown characters; empty if the model has none.
        unknown_id: The id for a run of unknown characters when there is no byte fallback.
        lengths: The length of each piece in characters, indexed by id.
    """

    proto: bytes
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    lengths: np.ndarray

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Read a ``.model`` file."""
        proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=proto)
        all_ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(i): i
            for i in all_ids
            if not any(check(i) for check in special_checks)
        }
        scores = {piece: model.get_score(i) for piece, i in ids.items()}
        lengths = np.array([len(model.id_to_piece(i)) for i in all_ids])
        return cls(
            proto,
            ids,
            scores,
            [i for i in all_ids if model.is_byte(i)],
            model.unk_id(),
            lengths,
        )

    @property
    def is_bpe(self) -> bool:
        """Whether the scores are merge ranks rather than log-probabilities."""
        return all(score.is_integer() for score in self.scores.values())


def find_best_paths(words: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return the distinct rows of ``words`` with a ``steps`` column containing the best path for ``word``.

    The word's multi-character pieces are the steps not contained in another step. Words with no such piece are
    dropped. No shuffle is needed if ``words`` is already partitioned by a subset of its columns.
    """
    edges = list(
        _iter_merge_costs(model) if model.is_bpe else _iter_unigram_costs(model)
    )
    pieces = create_local_df(
        words.sparkSession, edges, "piece string, steps array<long>, cost double"
    )
    edge = (
        F.struct("end", "start", "steps")
        if model.is_bpe
        else F.struct("end", "start", "steps", "cost")
    )
    max_piece_length = max(2, *map(len, model.ids))

    start = F.col("start")
    end = F.col("end")
    length = F.length("word")
    substrings = (
        words.filter(length > 1)
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 2)))
        .withColumn(
            "end",
            F.explode(F.sequence(start + 2, F.least(length, start + max_piece_length))),
        )
        .withColumn("piece", F.substr("word", start + 1, end - start))
    )
    lattices = (
        broadcast_or_skew_join(substrings, pieces, len(edges), "piece", "word")
        # Put a hash first in the grouping key so the aggregation's sort compares integers instead of strings.
        .groupBy(F.xxhash64("word"), *words.columns).agg(
            F.sort_array(F.collect_list(edge)).alias("edges")
        )
    )
    best_path = _best_bpe_path if model.is_bpe else _best_unigram_path
    return lattices.select(*words.columns, best_path(F.col("edges")).alias("steps"))


def _viterbi(
    edges: Column, empty_path: Column, extend: Callable[[Column, Column], Column]
) -> Column:
    """Compute the minimum-cost path to each position from edges sorted by end offset, and return the final path."""

    def relax(best_paths: Column, edge: Column) -> Column:
        n_paths = F.size(best_paths)
        last_path = F.element_at(best_paths, -1)
        prefix_paths = (
            F.when(n_paths == edge["end"], best_paths)
            .when(n_paths > edge["end"], F.slice(best_paths, 1, edge["end"]))
            .otherwise(
                F.concat(best_paths, F.array_repeat(last_path, edge["end"] - n_paths))
            )
        )
        return F.array_append(
            prefix_paths,
            F.least(
                last_path, extend(best_paths[F.least(edge["start"], n_paths - 1)], edge)
            ),
        )

    return F.aggregate(
        edges,
        F.array(empty_path),
        relax,
        lambda best_paths: F.element_at(best_paths, -1),
    )


def _append_edge(steps: Column, edge: Column) -> Column:
    shifted_steps = F.transform(
        edge["steps"], lambda step: step + edge["start"].cast("long") * ID_LIMIT
    )
    return F.flatten(F.array(steps, shifted_steps))


def _best_bpe_path(edges: Column) -> Column:
    best_path = _viterbi(
        edges,
        F.array(F.lit(_NO_MERGE)),
        lambda path, edge: F.sort_array(_append_edge(path, edge)),
    )
    return F.array_remove(best_path, _NO_MERGE)


def _best_unigram_path(edges: Column) -> Column:
    def make_path(cost: Column, steps: Column) -> Column:
        return F.struct(cost.alias("cost"), steps.alias("steps"))

    def extend(path: Column, edge: Column) -> Column:
        return make_path(path["cost"] + edge["cost"], _append_edge(path["steps"], edge))

    return _viterbi(
        edges, make_path(F.lit(0.0), F.array().cast("array<long>")), extend
    )["steps"]


def _iter_unigram_costs(model: SentencePieceModel) -> Iterator[dict]:
    unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
    for piece, score in model.scores.items():
        if len(piece) > 1:
            char_level_score = sum(
                model.scores.get(character, unknown_score) for character in piece
            )
            yield {
                "piece": piece,
                "steps": [model.ids[piece]],
                "cost": char_level_score - score,
            }


def _iter_merge_costs(model: SentencePieceModel) -> Iterator[dict]:
    """Yield each piece reachable through BPE merges, with the merges that build it encoded as steps."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(model.scores.values()), reverse=True))
    }
    for piece in model.ids:
        boundaries, steps, rank = list(range(len(piece) + 1)), [], 0
        while candidates := [
            (rank_by_score[model.scores[merged]], start, mid, merged)
            for start, mid, end in zip(boundaries, boundaries[1:], boundaries[2:])
            if (merged := piece[start:end]) in model.ids
        ]:
            merge_rank, start, mid, merged = min(candidates)
            # A merge cannot be applied before the merges it depends on.
            rank = max(rank, merge_rank)
            steps.append((rank * WORD_LIMIT + start) * ID_LIMIT + model.ids[merged])
            boundaries.remove(mid)
        if steps and len(boundaries) == 2:
            yield {"piece": piece, "steps": steps}
