"""Near-duplicate detection using Order MinHash (Marcais et al., 2019), verified by banded alignment.

A text's k-mers are its word shingles, each tagged with its occurrence number. A *sketch* selects the few k-mers
with the smallest hashes and hashes them in text order, so two texts have the same sketch only if they share those
k-mers in the same order. Texts with enough matching sketches are *candidates*, and candidates that reach the edit
similarity threshold are joined by an *edge*. Clusters are the connected components of the resulting graph.

Buckets of equal sketches are never capped or expanded into all pairs:

1. Exact duplicates are collapsed into one node.
2. Each node is aligned with its buckets' pivots, which connects a large cluster of near duplicates in linear time.
3. Candidate pairs still in different components are aligned. A pair that shares ``agreeing`` buckets still collides
   if each node skips its ``agreeing - 1`` largest buckets, where texts that only share boilerplate tend to land.
   In the remaining buckets, only nodes outside the largest component probe for matches, tile by tile, and pairs
   that share too few words to align are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacit.frames import CountedFrame, union_by_name
from tacit.joins import skew_join, bitmap_prefilter
from tacit.llm import batches
from tacit.llm.alignment import is_within_edit_distance
from tacit.llm.tables import (
    ROW_KEY,
    annotate_documents,
    evaluate_once,
    deduplicate_texts,
    store,
    store_with_metrics,
    text_digest,
    text_or_empty,
)
from tacit.operators.components import connected_components, contract_edges

TILE_NODES = 128

_HASHES_PER_BATCH = 1 << 20
_NUM_WORD_CODES = 1 << 16


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for the near-duplicate threshold and candidate generation.

    Two texts whose shingles have Jaccard similarity J and appear in the same order share a given sketch with
    probability about ``J ** minima``. The defaults miss fewer than one pair in a million at J = 2/3, and 3% of pairs
    at J = 1/2. Texts whose edits are spread evenly enough to push J below that are usually not compared.

    Attributes:
        shingle_words: Number of words per k-mer. A shorter text is treated as a single k-mer.
        similarity: Minimum edit similarity: one minus the word edit distance divided by the longer text's word count.
        minima: Number of k-mers per sketch.
        sketches: Number of sketches per text.
        agreeing: Minimum number of matching sketches for a candidate pair.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    minima: int = 2
    sketches: int = 64
    agreeing: int = 10

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.minima) < 1
            or not 1 <= self.agreeing <= self.sketches
        ):
            raise ValueError(
                "shingle_words and minima must be positive, and agreeing from 1 to sketches"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError(
                f"similarity must be above 0 and at most 1, got {self.similarity}"
            )


def group_near_duplicates(
    docs: DataFrame, sketching: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Annotate each row of ``docs`` (``doc_id``, ``text``) with its cluster of exact and near duplicates.

    Adds these columns, replacing any input columns with the same name: ``class_id``, the cluster's smallest
    ``doc_id`` (null only if all are null); ``class_size``, its row count; and ``is_duplicate``, which is false only
    for the representative row with that ID and for rows with the same ID and text.

    Case and ASCII punctuation are ignored. Null text is treated as empty, and texts with no words match only exact
    duplicates. IDs may be null or duplicated. Long texts are not truncated, and empty input produces an empty result.
    """

    def build_output_columns(cluster: Column) -> dict[str, Column]:
        is_representative = cluster["leads"] & F.col("doc_id").eqNullSafe(
            cluster["class_id"]
        )
        return {
            "class_id": cluster["class_id"],
            "class_size": cluster["class_size"],
            "is_duplicate": ~is_representative,
        }

    return annotate_documents(
        docs, text_digest(), _cluster_texts(docs, sketching), build_output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, sketching: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` cluster, with the smallest ID and the input columns."""
    rows = docs.select(
        text_digest().alias("content"),
        F.struct("*").alias("row"),
        _doc_id_sort_key().alias("order"),
    )
    deduplicated = rows.groupBy("content").agg(F.min_by("row", "order").alias("row"))
    return deduplicated.join(
        _cluster_texts(docs, sketching).filter(~F.col("leads")), "content", "left_anti"
    ).select("row.*")


def order_minhash(word_hashes: np.ndarray, sketching: MinHashConfig) -> np.ndarray:
    """Compute a text's Order MinHash sketches from its word hashes, which must be non-empty."""
    num_kmers = max(1, len(word_hashes) - sketching.shingle_words + 1)
    kmers = np.zeros(num_kmers, np.uint64)
    for offset in range(min(sketching.shingle_words, len(word_hashes))):
        kmers = batches.splitmix64(kmers + word_hashes[offset : offset + num_kmers])
    order = np.argsort(kmers, kind="stable")
    kmers[order] += _count_prior_occurrences(kmers[order]).astype(np.uint64)
    kmers = batches.splitmix64(kmers)

    sketches = batches.splitmix64(np.arange(1, sketching.sketches + 1, dtype=np.uint64))
    keys = kmers.astype(np.uint32) | np.uint32(1)
    multipliers = sketches.astype(np.uint32) | np.uint32(1)
    positions = np.empty(
        (min(sketching.minima, num_kmers), sketching.sketches), np.int64
    )
    step = max(1, _HASHES_PER_BATCH // num_kmers)
    for start in range(0, sketching.sketches, step):
        hashes = multipliers[start : start + step, None] * keys
        for min_positions in positions[:, start : start + step]:
            min_positions[:] = hashes.argmin(axis=1)
            hashes[np.arange(len(hashes)), min_positions] = np.iinfo(np.uint32).max
    for kmer_positions in np.sort(positions, axis=0):
        sketches = batches.splitmix64(sketches + kmers[kmer_positions])
    return sketches.view(np.int64)


def _count_prior_occurrences(sorted_values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each element in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _doc_id_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id")


def _cluster_texts(docs: DataFrame, sketching: MinHashConfig) -> DataFrame:
    """Return ``content``, ``class_id``, ``class_size`` and the representative flag ``leads`` for each distinct text."""
    texts = docs.select(
        "doc_id", text_digest().alias("content"), text_or_empty().alias("text")
    )
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, content binary, n_words long, sketches array<long>"
    nodes = deduplicate_texts(
        texts.mapInArrow(partial(_compute_sketches, sketching), schema)
    )
    candidates = _find_candidate_nodes(nodes, sketching)
    candidate_texts = _lookup_texts(
        nodes.select("node", *ROW_KEY).join(candidates, "node", "left_semi"), texts
    )

    def find_components(*edges: DataFrame) -> DataFrame:
        return connected_components(contract_edges(store(union_by_name(*edges))), store)

    roots = find_components(
        _filter_by_edit_similarity(
            store(_pivot_pairs(candidates)), candidate_texts, sketching
        )
    )
    with_bags = candidates.join(
        candidate_texts.mapInArrow(_compute_word_bags, "node long, bag binary"), "node"
    )
    remaining, metrics = store_with_metrics(
        _find_remaining_candidates(with_bags, roots, sketching), pairs=F.count("*")
    )
    if metrics["pairs"]:
        roots = find_components(
            roots.toDF("a", "b"),
            _filter_by_edit_similarity(remaining, candidate_texts, sketching),
        )

    members = store(
        _join_component_roots(nodes.select("node", "copies", *ROW_KEY), roots)
    )
    clusters = members.groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("node", F.struct(_doc_id_sort_key(), "content")).alias("leader"),
    )
    is_representative = (F.col("node") == F.col("leader")).alias("leads")
    return skew_join(members, clusters, "root", "node").select(
        "content", "class_id", "class_size", is_representative
    )


def _lookup_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up and materialize each node's ``text``. Matching texts are shuffled once; most others are prefiltered out."""
    nodes, metrics = store_with_metrics(nodes, rows=F.count("*"))
    prefiltered = bitmap_prefilter(
        texts, CountedFrame(nodes, metrics["rows"]), ROW_KEY
    ).select("content", "text")
    return store(
        prefiltered.dropDuplicates(["content"])
        .join(nodes, "content")
        .select("node", "text")
    )


def _join_component_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words = batches.split_words(pc.utf8_lower(texts))
    return np.split(
        batches.hash_strings(words.flatten()), batches.list_offsets(words)[1:-1]
    )


def _compute_sketches(
    sketching: MinHashConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.iter_text_slices(rows):
        texts = _hash_words(batch["text"])
        sketches = [
            order_minhash(words, sketching) if len(words) else None for words in texts
        ]
        columns = {
            "n_words": list(map(len, texts)),
            "sketches": pa.array(sketches, pa.list_(pa.int64())),
        }
        yield pa.record_batch({name: batch[name] for name in ROW_KEY} | columns)


def _compute_word_bags(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each text as a sorted bag of 16-bit word hashes. Hash collisions can only overestimate similarity."""
    for batch in batches.iter_text_slices(rows):
        bags = (
            np.sort(words.astype(np.uint16)).tobytes()
            for words in _hash_words(batch["text"])
        )
        yield pa.record_batch(
            {"node": batch["node"], "bag": pa.array(bags, pa.binary())}
        )


def _find_candidate_nodes(nodes: DataFrame, sketching: MinHashConfig) -> DataFrame:
    """Return nodes that share enough sketches with other nodes, with the shared ``buckets`` sorted smallest first."""
    members = nodes.select(
        "node", "n_words", "content", F.explode("sketches").alias("bucket")
    )
    pivot = F.min_by("node", F.xxhash64("content")).alias("pivot")
    buckets = store(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), pivot)
        .filter(F.col("size") > 1)
    )
    node_buckets = skew_join(
        members.drop("content"), buckets, "bucket", "node"
    ).groupBy("node", "n_words")
    node_buckets = node_buckets.agg(
        F.sort_array(F.collect_list(F.struct("size", "bucket", "pivot"))).alias(
            "buckets"
        )
    )
    return store(node_buckets.filter(F.size("buckets") >= sketching.agreeing))


def _pivot_pairs(candidates: DataFrame) -> DataFrame:
    """Pair each node with every other node that is the pivot of at least two of its buckets."""

    def find_repeated(pivots: Column) -> Column:
        return F.array_distinct(
            F.filter(pivots, lambda pivot, i: F.get(pivots, i + 1) == pivot)
        )

    pivots = evaluate_once(F.sort_array("buckets.pivot"), find_repeated)
    pairs = candidates.select(F.col("node").alias("a"), F.explode(pivots).alias("b"))
    return pairs.filter(F.col("a") != F.col("b"))


def _find_remaining_candidates(
    candidates: DataFrame, roots: DataFrame, sketching: MinHashConfig
) -> DataFrame:
    """Return the distinct cross-component candidate pairs with enough word overlap for their lengths."""
    prefix_buckets = F.slice("sketches", 1, F.size("sketches") - sketching.agreeing + 1)
    features = candidates.select(
        "node", "n_words", "bag", F.col("buckets.bucket").alias("sketches")
    )
    features = store(_join_component_roots(features, roots))
    members = features.select("node", "root", F.explode(prefix_buckets).alias("bucket"))
    bucket_stats = members.groupBy("bucket", "root").count().groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        F.count("*").alias("components"),
        F.max_by("root", "count").alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / TILE_NODES).alias("seeker_tiles"),
        F.ceil(F.sum("count") / TILE_NODES).alias("partner_tiles"),
    )
    # Few buckets span multiple components, so filter to those before joining the word bags.
    members = skew_join(
        members.drop("root"),
        store(bucket_stats.filter(F.col("components") > 1)),
        "bucket",
        "node",
    )
    members = store(members.join(features, "node"))

    def assign_tiles(nodes: DataFrame, role: str, other_role: str) -> DataFrame:
        own_tile = F.pmod(F.xxhash64("node"), f"{role}_tiles").alias(f"{role}_tile")
        other_tile = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_role}_tiles") - 1)
        ).alias(f"{other_role}_tile")
        return nodes.select("*", F.lit(role).alias("role"), own_tile, other_tile)

    probes = members.filter(F.col("root") != F.col("largest"))
    tiles = union_by_name(
        assign_tiles(probes, "seeker", "partner"),
        assign_tiles(members, "partner", "seeker"),
    )
    tiles = tiles.groupBy("bucket", "seeker_tile", "partner_tile")
    return tiles.applyInArrow(
        lambda rows: _find_tile_candidates(rows, sketching), "a long, b long"
    )


def _find_tile_candidates(rows: pa.Table, sketching: MinHashConfig) -> pa.Table:
    """Return the candidate pairs in a pair of tiles that share enough words to reach the similarity threshold."""
    nodes = rows["node"].to_numpy()
    lengths = rows["n_words"].to_numpy()
    a, b = _find_first_bucket_collisions(rows, sketching.agreeing)
    overlap = _count_shared_codes(rows["bag"].to_pylist(), a, b)
    has_min_overlap = overlap + 1 > sketching.similarity * np.maximum(
        lengths[a], lengths[b]
    )
    return pa.table({"a": nodes[a[has_min_overlap]], "b": nodes[b[has_min_overlap]]})


def _find_first_bucket_collisions(
    rows: pa.Table, min_shared_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of cross-component pairs that share enough buckets and first collide in this one.

    Each pair consists of a probe row (role ``seeker``) and a target row (role ``partner``).
    """
    is_probe = pc.equal(rows["role"], "seeker").to_numpy()
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    sketches = rows["sketches"].combine_chunks()
    buckets = sketches.flatten().to_numpy()
    row_indices = sketches.value_parent_indices().to_numpy()
    unique_buckets, col_indices = np.unique(buckets, return_inverse=True)
    membership, prior_membership = np.zeros(
        (2, rows.num_rows, len(unique_buckets)), np.float32
    )
    membership[row_indices, col_indices] = 1
    current_positions = np.flatnonzero(buckets == rows["bucket"][0].as_py())
    prior_membership[row_indices, col_indices] = (
        np.arange(len(buckets)) < current_positions[row_indices]
    )

    roots = rows["root"].to_numpy()
    target_matrix = membership[targets].T
    is_eligible = (roots[targets] == rows["largest"][0].as_py()) | (
        roots[probes, None] < roots[targets]
    )
    a, b = np.nonzero(
        is_eligible
        & (membership[probes] @ target_matrix >= min_shared_buckets)
        & (prior_membership[probes] @ target_matrix == 0)
    )
    return probes[a], targets[b]


def _count_shared_codes(bags: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the multiset intersection size for each pair of bags, an upper bound on the words an alignment matches."""
    codes = [np.frombuffer(bag, np.uint16) for bag in bags]
    occurrences = {j: _count_prior_occurrences(codes[j]) for j in set(b.tolist())}
    overlap = np.empty(len(a), np.int64)
    for i in np.unique(a):
        counts, pair_mask = np.bincount(codes[i], minlength=_NUM_WORD_CODES), a == i
        overlap[pair_mask] = [
            np.count_nonzero(occurrences[j] < counts.take(codes[j]))
            for j in b[pair_mask].tolist()
        ]
    return overlap


def _filter_by_edit_similarity(
    pairs: DataFrame, texts: DataFrame, sketching: MinHashConfig
) -> DataFrame:
    """Keep the pairs (``a``, ``b``) whose texts reach the edit similarity threshold."""

    def verify_pairs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.iter_text_slices(rows):
            is_similar = [
                is_within_edit_distance(
                    x,
                    y,
                    math.floor(
                        round((1 - sketching.similarity) * max(len(x), len(y)), 6)
                    ),
                )
                for x, y in zip(
                    _hash_words(batch["text"]), _hash_words(batch["shorter"])
                )
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    pairs = store(skew_join(pairs, texts.toDF("a", "of_a"), "a", "b"))
    pairs = skew_join(pairs, texts.toDF("b", "of_b"), "b", "a")
    by_size = F.when(
        F.octet_length("of_a") < F.octet_length("of_b"), F.array("of_a", "of_b")
    )
    by_size = by_size.otherwise(F.array("of_b", "of_a"))
    pairs = pairs.select(
        "a", "b", by_size[0].alias("shorter"), by_size[1].alias("text")
    )
    return pairs.mapInArrow(verify_pairs, "a long, b long")
