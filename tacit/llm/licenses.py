"""License detection via an exact set-similarity join of text blocks and notice templates (Xiao et al., 2008).

A template's *span* is its word count rounded up to a power of two. Text blocks are two spans long and start at
every multiple of the span, so a notice always fits within one block regardless of line wrapping. A block matches
if the fraction of the template's distinct words it contains reaches the containment threshold.

Words are sorted by corpus frequency, rarest first, and three lossless filters prune nearly all comparisons.
*Prefix filter*: the block must contain one of the template's first few words. *Length filter*: the block must have
enough words. *Positional filter*: enough words must follow the first shared word on both sides. Document text is
never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.frames import create_local_df
from tacit.joins import broadcast_or_skew_join
from tacit.llm import batches
from tacit.llm.license_notices import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from tacit.llm.tables import store, text_or_empty

_SCAN_SCHEMA = (
    "doc_id long, n_words long, phrases array<struct<word: long, label: string>>, "
    "blocks array<struct<span: long, first_word: long, tokens: array<long>>>"
)
_PHRASE_TYPE = pa.struct({"word": pa.int64(), "label": pa.string()})
_BLOCK_TYPE = pa.struct(
    {"span": pa.int64(), "first_word": pa.int64(), "tokens": pa.list_(pa.int64())}
)
_INDEX_SCHEMA = "span long, token long, place int, label string, wanted array<long>, required array<long>, overlap int"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    containment: float = 0.9,
) -> DataFrame:
    """Detect license names and notices in each row of ``docs`` (``doc_id``, ``text``).

    Words are runs of digits, lowercased ASCII letters and non-ASCII characters, indexed from 0. Output columns:

    - ``doc_id`` and ``n_words``.
    - ``phrases``: the ``word`` position and ``label`` of every exact phrase match, sorted.
    - ``notices``: the ``first_word``, ``end_word``, ``label`` and ``containment`` of every matching block, sorted.
    - ``labels``: the distinct labels from ``phrases`` and ``notices``, sorted.
    - ``score``: the maximum containment, 1 if a phrase matched, or 0 if nothing matched.

    Null text is treated as empty. IDs may be null or duplicated, and each row is scanned independently without
    truncation. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < containment <= 1:
        raise ValueError(
            f"containment must be above 0 and at most 1, got {containment}"
        )
    pattern_words = [
        _split_words(text)
        for text in (*(template.text for template in templates), *phrases)
    ]
    if not all(pattern_words) or any(
        set(_split_words(t.required)) - set(_split_words(t.text)) for t in templates
    ):
        raise ValueError(
            "templates and phrases need words, and a template must hold its required words"
        )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    vocabulary = _sort_words_by_frequency(texts, sorted(set().union(*pattern_words)))
    ranks = {word: rank for rank, word in enumerate(vocabulary)}
    index = [
        entry
        for template in templates
        for entry in _build_prefix_entries(template, ranks, containment)
    ]
    encoded_phrases = [
        ([ranks[word] for word in _split_words(phrase)], label)
        for phrase, label in phrases.items()
    ]

    scanned = texts.mapInArrow(
        partial(_scan_documents, vocabulary, encoded_phrases, index), _SCAN_SCHEMA
    )
    scanned = store(scanned.withColumn("row", F.monotonically_increasing_id()))
    results = scanned.join(_match_notices(scanned, index), "row", "left")
    results = results.select(
        "doc_id",
        "n_words",
        "phrases",
        F.coalesce("notices", F.array()).alias("notices"),
    )
    labels = F.sort_array(F.array_union("phrases.label", "notices.label"))
    score = F.greatest(
        F.array_max("notices.containment"), (F.size("phrases") > 0).cast("double")
    )
    return results.withColumns({"labels": labels, "score": score})


def _split_words(text: str) -> list[bytes]:
    return batches.split_words(pa.array([text]))[0].as_py()


def _encode_tokens(
    texts: pa.Array, vocabulary: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token IDs (-1 for out-of-vocabulary words) and each text's offset into it."""
    words = batches.split_words(texts)
    token_ids = pc.index_in(words.flatten(), pa.array(vocabulary, pa.binary()))
    return token_ids.fill_null(-1).to_numpy(), batches.list_offsets(words)


def _sort_words_by_frequency(texts: DataFrame, vocabulary: list[bytes]) -> list[bytes]:
    """Sort the vocabulary by ascending corpus frequency. Other words cannot add to an overlap, so need no rank."""

    def count_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches.iter_text_slices(rows):
            counts += np.bincount(
                _encode_tokens(batch["text"], vocabulary)[0] + 1, minlength=len(counts)
            )
        yield pa.record_batch(
            {"token": np.arange(len(vocabulary)), "count": counts[1:]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token long, count long"
    )
    counts = dict(partial_counts.groupBy("token").sum("count").collect())
    return [
        vocabulary[token]
        for token in sorted(
            range(len(vocabulary)), key=lambda token: counts.get(token, 0)
        )
    ]


def _build_prefix_entries(
    template: LicenseTemplate, ranks: Mapping[bytes, int], containment: float
) -> list[dict]:
    """Build one index row per template prefix token. A block with none of these tokens cannot reach ``overlap``."""
    words = _split_words(template.text)
    tokens = sorted({ranks[word] for word in words})
    min_overlap = max(1, math.ceil(round(containment * len(tokens), 9)))
    common_fields = {
        "span": 1 << (len(words) - 1).bit_length(),
        "label": template.label,
        "wanted": tokens,
        "required": [ranks[word] for word in _split_words(template.required)],
        "overlap": min_overlap,
    }
    return [
        {**common_fields, "token": token, "place": i}
        for i, token in enumerate(tokens[: len(tokens) - min_overlap + 1])
    ]


def _scan_documents(
    vocabulary: list[bytes],
    phrases: list[tuple[list[int], str]],
    index: list[dict],
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's phrase matches and the blocks that contain a prefix token, as sorted token sets."""
    prefixes = {
        span: [e["token"] for e in index if e["span"] == span]
        for span in {entry["span"] for entry in index}
    }
    for batch in batches.iter_text_slices(rows):
        tokens, offsets = _encode_tokens(batch["text"], vocabulary)
        row_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        phrase_matches, blocks = ([[] for _ in range(batch.num_rows)] for _ in range(2))
        for phrase, label in phrases:
            starts = np.flatnonzero(tokens == phrase[0])
            starts = starts[starts + len(phrase) <= offsets[row_indices[starts] + 1]]
            starts = starts[
                (tokens[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
            ]
            for row, position in zip(
                row_indices[starts].tolist(),
                (starts - offsets[row_indices[starts]]).tolist(),
            ):
                phrase_matches[row].append((position, label))
        for span, prefix in prefixes.items():
            hits = np.flatnonzero(np.isin(tokens, prefix))
            hit_spans = zip(
                row_indices[hits].tolist(),
                ((hits - offsets[row_indices[hits]]) // span).tolist(),
            )
            for row, start in {
                (row, max(0, span_idx - shift) * span)
                for row, span_idx in hit_spans
                for shift in (0, 1)
            }:
                block = tokens[offsets[row] : offsets[row + 1]][
                    start : start + 2 * span
                ]
                blocks[row].append((span, start, np.unique(block[block >= 0]).tolist()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "phrases": pa.array(
                    map(sorted, phrase_matches), pa.list_(_PHRASE_TYPE)
                ),
                "blocks": pa.array(blocks, pa.list_(_BLOCK_TYPE)),
            }
        )


def _match_notices(scanned: DataFrame, index: list[dict]) -> DataFrame:
    """Join block tokens to template prefixes, filter and verify the candidates, and aggregate ``notices`` per row."""
    blocks = scanned.select("row", "n_words", F.inline("blocks"))
    probes = blocks.select("*", F.posexplode("tokens").alias("at", "token"))
    prefixes = create_local_df(scanned.sparkSession, index, _INDEX_SCHEMA)
    pairs = broadcast_or_skew_join(
        probes, prefixes, len(index), ["token", "span"], "row"
    )
    min_overlap = F.col("overlap")
    shared_count = F.size(F.array_intersect("tokens", "wanted"))
    length_filter = F.size("tokens") >= min_overlap
    positional_filter = (
        F.least(F.size("tokens") - F.col("at"), F.size("wanted") - F.col("place"))
        >= min_overlap
    )
    is_match = (shared_count >= min_overlap) & (
        F.size(F.array_except("required", "tokens")) == 0
    )
    end_word = F.least(F.col("first_word") + 2 * F.col("span"), "n_words").alias(
        "end_word"
    )
    notice = F.struct(
        "first_word",
        end_word,
        "label",
        (shared_count / F.size("wanted")).alias("containment"),
    )
    matches = pairs.filter(length_filter & positional_filter & is_match)
    return matches.groupBy("row").agg(
        F.sort_array(F.collect_set(notice)).alias("notices")
    )
