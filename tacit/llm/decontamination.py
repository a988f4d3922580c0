"""Benchmark decontamination: find document windows that are near duplicates of a benchmark item.

A window has the same length as the item. Both are multisets of word shingles, weighted by character length so that
runs of short stop words contribute little. Each window gets a 64-bit weighted SimHash, multi-index hashing over
fingerprint blocks finds all items within the Hamming radius (Norouzi et al., 2012), and candidates are verified
with exact weighted Jaccard similarity. Only built-in Spark functions are used.

Fingerprinting every window at every item length would take dozens of passes over the corpus, so windows that
cannot pass verification are pruned first. An item's *seeds* are its rarest shingles, covering just over
``1 - similarity`` of its weight. A window that contains none of them cannot reach the similarity threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacit.frames import sql_array
from tacit.joins import skew_join, broadcast_or_skew_join
from tacit.llm.tables import (
    ROW_KEY,
    annotate_documents,
    evaluate_once,
    store,
    store_with_metrics,
    total,
    text_or_empty,
)
from tacit.session import get_parallelism

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
FINGERPRINT_BITS = 64

# A shingle is packed into one integer: a hash of its words, with its weight in the low bits.
_WEIGHT_MASK = 0xFF


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows to benchmark items.

    Attributes:
        shingle_words: Number of words per shingle. Shorter items are not evidence of contamination and are ignored.
        similarity: Minimum weighted Jaccard similarity between a window and an item.
        radius: Maximum Hamming distance between their fingerprints. A similarity of 0.8 corresponds to about 10 bits.
        blocks: Number of blocks in the fingerprint index. Fewer blocks give fewer candidates but a larger index.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingle_words must be positive, and similarity above 0 and at most 1"
            )
        if self.radius < 0 or not 2 <= self.blocks <= FINGERPRINT_BITS:
            raise ValueError(
                f"radius must not be negative, and blocks must be from 2 to {FINGERPRINT_BITS}"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Annotate ``docs`` (``doc_id``, ``text``) with the ``benchmark`` items (``item_id``, ``text``) each row contains.

    Adds these columns, replacing any input columns with the same name:

    - ``matches``: the best window for each matched item, sorted by ``item_id``, with its ``similarity``, Hamming
      ``distance`` and zero-based ``first_word``. Ties go to the earliest window.
    - ``contaminated``: whether the row has any match.

    Case and punctuation are ignored. A text shorter than an item is treated as a single window. Null and empty
    texts on either side never match, and an empty benchmark produces no matches. IDs may be null or duplicated, and
    every row is returned. Long texts are not truncated, and empty input produces an empty result.
    """
    content_hash = F.xxhash64(text_or_empty())
    texts = docs.select(
        "doc_id", content_hash.alias("content"), text_or_empty().alias("text")
    )
    items = benchmark.select("item_id", _extract_words().alias("words")).distinct()
    items = items.filter(F.size("words") >= config.shingle_words)
    items = items.select(
        "item_id",
        evaluate_once(
            F.col("words"), lambda words: _build_shingles(words, config)
        ).alias("shingles"),
    )
    items, metrics = store_with_metrics(
        items.withColumns(
            {"item": F.monotonically_increasing_id(), "size": F.size("shingles")}
        ),
        items=F.count("*"),
        shingles=F.coalesce(F.sum("size"), F.lit(0)),
    )

    candidates = store(
        _find_texts_with_seeds(
            texts,
            store(_select_seed_shingles(items, config)),
            metrics["shingles"],
            config,
        )
    )
    windows = store(
        simhash(_explode_window_shingles(candidates), *ROW_KEY, "size", "first_word")
    )
    fingerprints = store(
        simhash(items.withColumn("shingle", F.explode("shingles")), "item", "size")
    )
    pairs = join_within_hamming_radius(windows, fingerprints, metrics["items"], config)
    pairs = pairs.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("size", "first_word", "item", "distance")).alias("near")
    )
    pairs = skew_join(candidates, pairs, ROW_KEY, "content").select(
        *ROW_KEY, "shingles", F.inline("near")
    )
    pairs = store(
        pairs.withColumn(
            "shingles", F.slice("shingles", F.col("first_word") + 1, F.col("size"))
        )
    )
    pairs = skew_join(
        pairs,
        items.select("item", "item_id", F.col("shingles").alias("theirs")),
        "item",
        "doc_id",
    )
    scored = pairs.withColumn(
        "similarity", weighted_jaccard(F.col("shingles"), F.col("theirs"))
    )
    match = F.struct("item_id", "similarity", "distance", "first_word")
    doc_matches = (
        scored.filter(F.col("similarity") >= config.similarity)
        .groupBy(*ROW_KEY, "item_id")
        .agg(
            F.max_by(
                match, F.struct("similarity", -F.col("first_word"), -F.col("distance"))
            ).alias("best")
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("best")).alias("matches"))
    )
    return annotate_documents(
        docs,
        content_hash,
        store(doc_matches),
        lambda result: {
            "matches": F.coalesce(result["matches"], F.array()),
            "contaminated": result.isNotNull(),
        },
    )


def simhash(shingles: DataFrame, *key_cols: str) -> DataFrame:
    """Compute a SimHash ``fingerprint`` per key: the weighted bitwise majority of its ``shingle`` hashes."""
    half_bits = FINGERPRINT_BITS // 2
    # Each sum accumulates the weights for two bit positions, one in each half of the integer.
    sum_exprs = (
        f"sum((shiftrightunsigned(hashed, {bit}) & {1 << half_bits | 1}L) * weight) as v{bit}"
        for bit in range(half_bits)
    )
    bit_exprs = (
        f"shiftleft(bigint(2 * (shiftright(v{bit % half_bits}, {bit - bit % half_bits}) & {(1 << half_bits) - 1}L) > mass), {bit})"
        for bit in range(FINGERPRINT_BITS)
    )
    hashes = shingles.select(
        *key_cols,
        F.xxhash64("shingle").alias("hashed"),
        _decode_weight(F.col("shingle")).alias("weight"),
    )
    bit_weights = hashes.groupBy(*key_cols).agg(
        F.sum("weight").alias("mass"), *map(F.expr, sum_exprs)
    )
    return bit_weights.selectExpr(*key_cols, f"{' | '.join(bit_exprs)} as fingerprint")


def weighted_jaccard(left: Column, right: Column) -> Column:
    """Return the weighted Jaccard similarity of two shingle multisets: intersection weight over union weight."""
    intersection_weight = _total_weight(
        F.array_intersect(_multiset_to_set(left), _multiset_to_set(right))
    )
    return evaluate_once(
        intersection_weight,
        lambda weight: weight / (_total_weight(left) + _total_weight(right) - weight),
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.upper(text_or_empty())), F.lit(WORD_PATTERN), 0
    )


def _hash_shingle(words: Column, start: Column, config: MatchConfig) -> Column:
    parts = [words[start + offset] for offset in range(config.shingle_words)]
    return _encode_weight(
        F.xxhash64(*parts), F.least(sum(map(F.length, parts)), F.lit(_WEIGHT_MASK))
    )


def _shingle_starts(words: Column, config: MatchConfig) -> Column:
    last_start = F.size(words) - config.shingle_words
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _build_shingles(words: Column, config: MatchConfig) -> Column:
    return F.transform(
        _shingle_starts(words, config),
        lambda start: _hash_shingle(words, start, config),
    )


def _encode_weight(hashed: Column, weight: Column) -> Column:
    return hashed.bitwiseAND(~_WEIGHT_MASK).bitwiseOR(weight)


def _decode_weight(shingle: Column) -> Column:
    return shingle.bitwiseAND(_WEIGHT_MASK)


def _total_weight(shingles: Column) -> Column:
    return total(F.transform(shingles, _decode_weight))


def _multiset_to_set(shingles: Column) -> Column:
    """Convert a multiset to a set by rehashing each repeat of a shingle with its occurrence number."""

    def rehash_duplicates(sorted_shingles: Column) -> Column:
        def rehash_if_duplicate(shingle: Column, i: Column) -> Column:
            rehashed = _encode_weight(
                F.xxhash64(shingle, i - F.array_position(sorted_shingles, shingle)),
                _decode_weight(shingle),
            )
            return F.when(F.get(sorted_shingles, i - 1) == shingle, rehashed).otherwise(
                shingle
            )

        return F.transform(sorted_shingles, rehash_if_duplicate)

    return evaluate_once(F.sort_array(shingles), rehash_duplicates)


def _select_seed_shingles(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the distinct pairs of seed ``shingle`` and item ``size``."""
    shingles = items.select("item", "size", F.explode("shingles").alias("shingle"))
    shingles = skew_join(
        shingles, shingles.groupBy("shingle").count(), "shingle", "item"
    )
    weight = _decode_weight(F.col("shingle"))
    item_window = Window.partitionBy("item")
    cumulative_window = item_window.orderBy(F.desc("count"), "shingle").rowsBetween(
        Window.unboundedPreceding, 0
    )
    shingles = shingles.withColumn(
        "share", F.sum(weight).over(cumulative_window) / F.sum(weight).over(item_window)
    )
    return (
        shingles.filter(F.col("share") >= config.similarity)
        .select("shingle", "size")
        .distinct()
    )


def _find_texts_with_seeds(
    texts: DataFrame, seeds: DataFrame, max_seeds: int, config: MatchConfig
) -> DataFrame:
    """Return deduplicated texts that contain a seed, with ``shingles`` and ``seeded`` (seed positions by item size)."""
    words = texts.select(*ROW_KEY, _extract_words().alias("words"))
    positions = words.select(
        "*", F.explode(_shingle_starts(F.col("words"), config)).alias("at")
    )
    positions = positions.select(
        *ROW_KEY,
        "at",
        _hash_shingle(F.col("words"), F.col("at"), config).alias("shingle"),
    )
    hits = broadcast_or_skew_join(positions, seeds, max_seeds, "shingle", "doc_id")
    hits = store(
        hits.groupBy(*ROW_KEY, "size").agg(
            F.sort_array(F.collect_set("at")).alias("hits")
        )
    )
    hits = hits.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("size", "hits")).alias("seeded")
    )

    candidates = skew_join(texts, hits, ROW_KEY, "doc_id").dropDuplicates(ROW_KEY)
    return candidates.select(
        *ROW_KEY,
        "seeded",
        evaluate_once(_extract_words(), lambda w: _build_shingles(w, config)).alias(
            "shingles"
        ),
    )


def _explode_window_shingles(candidates: DataFrame) -> DataFrame:
    """Return one row per ``shingle`` for each window that contains a seed from an item of the same ``size``."""
    size, hits = F.col("size"), F.col("hits")

    def new_window_starts(hit: Column, i: Column) -> Column:
        first = F.greatest(F.lit(0), hit - size + 1, F.get(hits, i - 1) + 1)
        last = F.least(hit, F.greatest(F.lit(0), F.size("shingles") - size))
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())

    # Keep each text's windows in one partition so the SimHash aggregation needs no shuffle.
    candidates = candidates.repartition(
        get_parallelism(candidates.sparkSession), *ROW_KEY
    )
    starts = candidates.select(*ROW_KEY, "shingles", F.inline("seeded"))
    starts = starts.withColumn(
        "starts", F.flatten(F.transform(hits, new_window_starts))
    )
    windows = starts.withColumn("first_word", F.explode_outer("starts"))
    return windows.withColumn(
        "shingle", F.explode(F.slice("shingles", F.col("first_word") + 1, size))
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, item_count: int, config: MatchConfig
) -> DataFrame:
    """Join each window to every ``item`` of the same size whose fingerprint is within the Hamming radius.

    Such a pair differs by at most ``radius // blocks`` bits in at least one block, so each item is indexed under
    every block value within that distance of its own. Pairs are deduplicated by keeping the first matching block.
    """
    block_radius = config.radius // config.blocks
    block_bits = [
        range(block, FINGERPRINT_BITS, config.blocks) for block in range(config.blocks)
    ]
    masks = F.array(*(F.lit(_signed_bitmask(bits)).cast("long") for bits in block_bits))
    flips = [
        [
            _signed_bitmask(subset)
            for n in range(block_radius + 1)
            for subset in combinations(bits, n)
        ]
        for bits in block_bits
    ]
    flips_by_block = F.expr(
        sql_array(sql_array(f"{flip}L" for flip in block) for block in flips)
    )

    index = items.withColumnRenamed("fingerprint", "their_fingerprint")
    index = index.select("*", F.posexplode(masks).alias("block", "mask"))
    index = index.withColumn("flip", F.explode(flips_by_block[F.col("block")]))
    block_value = (
        F.col("their_fingerprint").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip"))
    )
    index = index.select(
        "item", "size", "their_fingerprint", "block", block_value.alias("value")
    )

    probes = windows.select("*", F.posexplode(masks).alias("block", "mask"))
    probes = probes.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
    pairs = broadcast_or_skew_join(
        probes,
        index,
        item_count * sum(map(len, flips)),
        ["value", "block", "size"],
        "doc_id",
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("their_fingerprint"))
    block_matches = F.array(
        *(
            F.bit_count(diff_bits.bitwiseAND(masks[b])) <= block_radius
            for b in range(config.blocks)
        )
    )
    pairs = pairs.withColumn("distance", F.bit_count(diff_bits)).filter(
        F.col("distance") <= config.radius
    )
    pairs = pairs.filter(F.array_position(block_matches, True) == F.col("block") + 1)
    return pairs.select(*ROW_KEY, "size", "first_word", "item", "distance")


def _signed_bitmask(bits: tuple[int, ...] | range) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
