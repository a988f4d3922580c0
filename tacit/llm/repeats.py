"""Exact substring deduplication with a sparse suffix array: remove every long substring that occurs more than once.

String equality is determined solely by ``prefix_doubling``. Ranking a suffix at every byte would shuffle about a
hundred times the corpus size, so this module first selects candidate suffixes sufficient to cover every repeat:

- *Anchors* (minimizers). Every substring of the target length has an anchor: its half-length substring with the
  minimum rolling hash. Equal substrings have equal anchors, so text around a unique anchor needs no ranking. Within
  a repeat, anchors are at most half the length apart, and their suffixes cover everything but its boundaries.
- *Boundaries*. A repeat ends where the contexts of two occurrences of an anchor diverge. Sorting the contexts yields
  all of these branch points, and each occurrence adds the suffixes that start, or whose prefix ends, at them.
- *Pruning*. Periodic text and frequent passages would emit the same substring many times. Each task emits it twice,
  and after that only as often as needed to cover the same bytes.

Hash collisions only add candidate suffixes, so the result is byte-exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacit.frames import union_by_name
from tacit.functions.arrays import find_run_boundaries
from tacit.joins import skew_join
from tacit.llm import batches
from tacit.llm.prefix_doubling import find_repeated_suffixes
from tacit.llm.tables import (
    ROW_KEY,
    annotate_documents,
    evaluate_once,
    deduplicate_texts,
    store,
    text_digest,
    total,
    text_or_empty,
)

# Any large odd number works as the rolling hash base.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_STARTS_PER_BATCH = 1 << 15
_MAX_CACHE_BYTES = 32 << 20

_CONTEXT_SCHEMA = "anchor long, leftward boolean, context binary"
_BRANCH_POINT_SCHEMA = f"{_CONTEXT_SCHEMA}, depth long"


def remove_repeated_substrings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove the bytes covered by repeated substrings from every row of ``docs`` (``doc_id``, ``text``).

    A substring of ``length`` UTF-8 bytes is repeated if it also occurs at any other position in the input, in the same
    or another document, including overlaps. All occurrences are removed, and substrings never span documents. Adds
    these columns, replacing input columns of the same name:

    - ``n_bytes``, ``n_removed``, and ``spans``, the ``start`` and ``end`` (exclusive) of each maximal removed span.
    - ``kept_bytes``, the remaining bytes concatenated, and ``clean_text``, the same with U+FFFD for split characters.

    Null text is treated as empty. Texts under ``length`` bytes are kept even if duplicated. Ids may be null or
    non-unique, and duplicate rows count as repeats. Long texts are searched in full, and empty input returns no rows.
    """
    if length < 2:
        raise ValueError(f"length must be at least 2, got {length}")
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(
        "doc_id", text_digest().alias("content"), text_bytes.alias("text")
    )
    texts = texts.filter(F.length("text") >= length)
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, content binary, anchor array<long>, place array<int>"
    nodes = deduplicate_texts(
        texts.mapInArrow(partial(_extract_anchors, length), schema)
    )

    starts = find_repeated_suffixes(
        _select_candidate_suffixes(texts, nodes, length), length
    )
    starts = starts.groupBy("node").agg(
        F.sort_array(F.collect_list("position")).alias("starts")
    )
    annotations = nodes.join(starts, "node", "left").filter(
        (F.col("copies") > 1) | F.col("starts").isNotNull()
    )
    annotations = store(
        annotations.select(
            "content",
            "copies",
            _merge_covered_spans(F.col("starts"), length).alias("spans"),
        )
    )

    def build_columns(annotation: Column) -> dict[str, Column]:
        full_span = F.array(
            F.struct(F.lit(0).alias("start"), F.length(text_bytes).alias("end"))
        )
        spans = F.when(annotation["copies"] > 1, full_span).otherwise(
            F.coalesce(annotation["spans"], F.array())
        )
        gaps = evaluate_once(
            text_bytes,
            lambda text: evaluate_once(
                spans, lambda removed: _extract_gaps(text, removed)
            ),
        )
        return {
            "n_bytes": F.length(text_bytes).cast("long"),
            "n_removed": total(
                F.transform(spans, lambda span: span["end"] - span["start"])
            ),
            "spans": spans,
            "kept_bytes": F.concat_ws("", gaps).cast("binary"),
            "clean_text": F.concat_ws(
                "", F.transform(gaps, lambda gap: F.make_valid_utf8(gap))
            ),
        }

    return annotate_documents(docs, text_digest(), annotations, build_columns)


def _get_anchor_dimensions(length: int) -> tuple[int, int]:
    """Return the anchor width in bytes and the number of possible anchor positions in ``length`` bytes."""
    return length // 2, length - length // 2 + 1


def _extract_anchors(
    length: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hashes and byte positions of each text's anchors."""
    width, reach = _get_anchor_dimensions(length)
    bases = _ROLLING_HASH_BASE, pow(_ROLLING_HASH_BASE, -1, 2**64)
    powers, inverse_powers = (
        np.cumprod(np.full(_STARTS_PER_BATCH + length, base, np.uint64))
        for base in bases
    )
    indices = np.arange(len(powers), dtype=np.uint64)
    position_mask = np.uint64(2**32 - 1)
    byte_hashes = batches.splitmix64(np.arange(1, 257, dtype=np.uint64))

    def find_anchors(text: np.ndarray) -> dict[int, int]:
        hash_by_position = {}
        for chunk_start in range(0, len(text) - length + 1, _STARTS_PER_BATCH):
            chunk = text[chunk_start : chunk_start + _STARTS_PER_BATCH + length - 1]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(
                byte_hashes.take(chunk) * powers[: len(chunk)], out=prefix_sums[1:]
            )
            hashes = (prefix_sums[width:] - prefix_sums[:-width]) * inverse_powers[
                : len(chunk) - width + 1
            ]
            # Pack the position into the low bits so the sliding window minimum also locates the leftmost minimum hash.
            minima = hashes & ~position_mask | indices[: len(hashes)]
            window_size = 1
            while step := min(window_size, reach - window_size):
                minima = np.minimum(minima[:-step], minima[step:])
                window_size = window_size + step
            positions = (
                np.append(minima[0], minima[1:][minima[1:] != minima[:-1]])
                & position_mask
            ).astype(np.int64)
            hash_by_position.update(
                zip(
                    (chunk_start + positions).tolist(),
                    hashes[positions].view(np.int64).tolist(),
                )
            )
        return hash_by_position

    for batch in batches.iter_text_slices(rows):
        data, offsets = batches.strings_to_buffer(batch["text"])
        anchors = [find_anchors(text) for text in np.split(data, offsets[1:-1])]
        anchor_offsets = batches.lengths_to_offsets(list(map(len, anchors)))
        hashes = batches.lists(
            np.fromiter(chain.from_iterable(map(dict.values, anchors)), np.int64),
            anchor_offsets,
        )
        positions = batches.lists(
            np.fromiter(chain.from_iterable(anchors), np.int32), anchor_offsets
        )
        yield pa.record_batch(
            {name: batch[name] for name in ROW_KEY}
            | {"anchor": hashes, "place": positions}
        )


def _select_candidate_suffixes(
    texts: DataFrame, nodes: DataFrame, length: int
) -> DataFrame:
    """Return the distinct texts that contain a repeated anchor, with the ``starts`` of the suffixes to rank."""
    width, reach = _get_anchor_dimensions(length)
    occurrences = nodes.select("node", F.inline(F.arrays_zip("anchor", "place")))
    repeated_anchors = store(
        occurrences.groupBy("anchor")
        .count()
        .filter(F.col("count") > 1)
        .select("anchor")
    )
    occurrences = store(skew_join(occurrences, repeated_anchors, "anchor", "place"))
    node_anchors = occurrences.groupBy("node").agg(
        F.collect_list(F.struct("anchor", "place")).alias("anchors")
    )
    candidates = skew_join(
        texts,
        node_anchors.join(nodes.select("node", *ROW_KEY), "node"),
        ROW_KEY,
        "doc_id",
    )
    candidates = store(
        candidates.select("node", "text", "anchors").dropDuplicates(["node"])
    )

    branch_points = _find_branch_points(
        candidates.mapInArrow(
            partial(_extract_anchor_contexts, width, reach), _CONTEXT_SCHEMA
        ).distinct(),
        reach,
    )
    shift = (
        F.when(F.col("leftward"), -F.col("depth"))
        .otherwise(F.col("depth") + width - length)
        .cast("int")
    )
    shifts = store(
        branch_points.groupBy("anchor").agg(F.collect_set(shift).alias("shifts"))
    )
    shifted_starts = F.transform(
        F.array_append(F.coalesce("shifts", F.array()), 0),
        lambda offset: F.col("place") + offset,
    )
    starts = skew_join(occurrences, shifts, "anchor", "place", "left").groupBy("node")
    starts = starts.agg(
        F.array_distinct(F.flatten(F.collect_list(shifted_starts))).alias("starts")
    )
    valid_starts = evaluate_once(
        F.length("text") - length,
        lambda max_start: F.filter("starts", lambda start: start.between(0, max_start)),
    )
    suffixes = store(
        candidates.join(starts, "node").select(
            "node", "text", valid_starts.alias("starts")
        )
    )
    return suffixes.mapInArrow(partial(_prune_repeated_starts, length), suffixes.schema)


def _prune_repeated_starts(
    length: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune starts whose substring this task already emitted twice, keeping the first and last per ``length`` bytes."""
    substring_counts = Counter()

    def prune_starts(text: bytes, starts: np.ndarray) -> np.ndarray:
        is_redundant = np.empty(len(starts), bool)
        for i, start in enumerate(starts.tolist()):
            if len(substring_counts) * max(length, 200) > _MAX_CACHE_BYTES:
                substring_counts.clear()
            substring = text[start : start + length]
            substring_counts[substring] = count = substring_counts[substring] + 1
            is_redundant[i] = count > 2
        redundant = starts[is_redundant]
        bounds = find_run_boundaries(redundant // length)
        return np.unique(
            np.concatenate(
                [
                    starts[~is_redundant],
                    redundant[bounds[:-1]],
                    redundant[bounds[1:] - 1],
                ]
            )
        )

    for batch in batches.iter_text_slices(rows):
        starts = (np.sort(row.values.to_numpy()) for row in batch["starts"])
        pruned_starts = pa.array(
            map(prune_starts, batch["text"].to_pylist(), starts), pa.list_(pa.int32())
        )
        yield pa.record_batch(
            {"node": batch["node"], "text": batch["text"], "starts": pruned_starts}
        )


def _extract_anchor_contexts(
    width: int, reach: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the left (reversed) and right context of each anchor, up to ``reach`` bytes each."""
    for batch in batches.iter_text_slices(rows):
        contexts = set()
        for text, anchors in zip(batch["text"].to_pylist(), batch["anchors"]):
            for anchor, position in zip(
                *(field.to_numpy().tolist() for field in anchors.values.flatten())
            ):
                contexts.add(
                    (anchor, True, text[max(0, position - reach) : position][::-1])
                )
                contexts.add(
                    (anchor, False, text[position + width : position + width + reach])
                )
        yield pa.record_batch(
            list(map(list, zip(*contexts))), ["anchor", "leftward", "context"]
        )


def _find_branch_points(contexts: DataFrame, reach: int) -> DataFrame:
    """Find, per anchor and direction, every ``depth`` below ``reach`` where a context ends or diverges from another.

    The longest common prefix of any two contexts equals that of some adjacent pair in sorted order. Pairs that cross
    a partition boundary are compared in a second pass over the first and last row of each partition.
    """
    sort_columns = contexts.columns
    compare = partial(_compare_adjacent_contexts, reach)
    first_pass = store(
        contexts.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(compare, _BRANCH_POINT_SCHEMA)
    )
    boundary_rows = (
        first_pass.filter(F.col("context").isNotNull())
        .select(*sort_columns)
        .repartition(1)
        .sortWithinPartitions(*sort_columns)
    )
    return union_by_name(
        first_pass, boundary_rows.mapInArrow(compare, _BRANCH_POINT_SCHEMA)
    ).filter(F.col("depth").isNotNull())


def _compare_adjacent_contexts(
    reach: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        {
            "anchor": pa.int64(),
            "leftward": pa.bool_(),
            "context": pa.binary(),
            "depth": pa.int64(),
        }
    )
    previous = None
    for batch in rows:
        output_rows = set()
        for row in zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        ):
            anchor, leftward, context = row
            if previous is None:
                output_rows.add((*row, None))
            elif previous[:2] == (anchor, leftward):
                output_rows.add(
                    (
                        anchor,
                        leftward,
                        None,
                        _common_prefix_length(previous[2], context),
                    )
                )
            if len(context) < reach:
                output_rows.add((anchor, leftward, None, len(context)))
            previous = row
        yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))
    if previous is not None:
        yield pa.RecordBatch.from_struct_array(pa.array([(*previous, None)], row_type))


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return (
        size
        - (
            (
                int.from_bytes(left[:size], "big") ^ int.from_bytes(right[:size], "big")
            ).bit_length()
            + 7
        )
        // 8
    )


def _merge_covered_spans(starts: Column, length: int) -> Column:
    """Merge the ``length``-byte intervals at the sorted ``starts`` into maximal spans."""
    first_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(start - F.get(starts, i - 1) > length, F.lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(F.get(starts, i + 1) - start > length, F.lit(True)),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("start"), (last + length).alias("end")
        ),
    )


def _extract_gaps(text: Column, spans: Column) -> Column:
    """Return the bytes before, between and after the spans, as strings that may not be valid UTF-8."""

    def extract_gap(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.length(text))
        return F.substr(text, start + 1, end - start).cast("string")

    return F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap)
