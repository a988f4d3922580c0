"""PII redaction: mask identifiers matched by regex, along with the terms that could re-identify them.

Every distinct identifier is a protected entity with information content ``IC = -log p(entity)``. A term reveals
``PMI = log(p(entity, term) / (p(entity) p(term)))`` of that information, with probabilities estimated from document
frequencies over the whole corpus. ``PMI / IC`` is the term's *disclosure* score, which is 1 if the term never occurs
without the entity (Sánchez and Batet, "C-sanitized", 2016). Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacit.frames import CountedFrame, union_by_name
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

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
GENERALISED, REMOVED = "generalised", "removed"


@dataclass(frozen=True)
class DisclosureThresholds:
    """Thresholds for redacting a term based on its disclosure score.

    Attributes:
        generalise: Minimum score at which a term is replaced by a placeholder for its class: name, number or word.
        remove: Minimum score at which a term is deleted without a placeholder.
        min_texts: Minimum number of distinct texts in which a term and an entity must co-occur to be scored.
    """

    generalise: float = 0.9
    remove: float = 0.99
    min_texts: int = 2


class PiiDetector(NamedTuple):
    """A PII type, with a regex that finds candidates and a validator that filters out false positives."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    checksum = total(
        F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value)
    )
    return F.when(
        F.length(_extract_digits(match)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


# The lookbehinds and possessive quantifiers don't change what matches. They keep matching linear-time and
# prevent stack overflows on long runs of characters.
PII_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    PiiDetector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4
    ),
    PiiDetector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    PiiDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)
SPAN_KINDS = (*(detector.kind for detector in PII_DETECTORS), GENERALISED, REMOVED)

_UTF32_BOM = b"\x00\x00\xfe\xff"


def redact_personal_data(
    docs: DataFrame, thresholds: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Detect and mask PII in ``docs`` (``doc_id``, ``text``), returning every input row.

    Adds these columns, overwriting input columns of the same name:

    - ``spans``: structs of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``mask``, sorted by start
      and then in ``SPAN_KINDS`` order. Each detector runs independently, so spans may overlap.
    - ``clean_text``: the text with every span replaced by its mask. Overlapping spans share the first one's mask.

    High-disclosure terms are masked in every document, since they can identify an entity even where it is not
    mentioned. Null text is treated as empty. Ids may be null or duplicated; every row is counted and returned, but
    duplicate texts count once towards ``min_texts``. Long texts are not truncated, and empty input gives an empty
    result.
    """
    content_hash = F.xxhash64(text_or_empty())
    texts = docs.select(
        "doc_id", content_hash.alias("content"), text_or_empty().alias("text")
    )
    has_pii = reduce(
        or_, (F.exists(_extract_matches(d.pattern), d.is_valid) for d in PII_DETECTORS)
    )
    pii_texts = (
        texts.filter(has_pii)
        .groupBy(*ROW_KEY, "text")
        .agg(F.count("*").alias("copies"))
    )
    pii_texts = store(pii_texts.withColumn("row", F.monotonically_increasing_id()))
    row_keys = pii_texts.drop("text")

    mentions = store(_find_mentions(pii_texts.select("row", "text")))
    risky_terms, metrics = store_with_metrics(
        _compute_disclosure_scores(texts, pii_texts, mentions, thresholds),
        terms=F.count("*"),
    )
    if metrics["terms"]:
        other_texts = _find_other_texts_with_terms(
            texts, pii_texts, CountedFrame(risky_terms.select("term"), metrics["terms"])
        )
        row_keys = union_by_name(row_keys, other_texts.drop("text"))
        mentions = union_by_name(
            mentions, store(_find_mentions(other_texts.select("row", "text")))
        )
    term_mentions = mentions.filter(F.col("kind").isNull())
    should_remove = F.col("disclosure") >= thresholds.remove
    risky_mentions = skew_join(term_mentions, risky_terms, "term", "row").withColumns(
        {
            "kind": F.when(should_remove, REMOVED).otherwise(GENERALISED),
            "mask": F.when(should_remove, "").otherwise(F.col("mask")),
        }
    )
    kind_order = F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind")).alias("order")
    span = F.struct("start", kind_order, "end", "kind", "mask", "covered")
    spans_by_row = union_by_name(
        mentions.filter(F.col("kind").isNotNull()), risky_mentions
    ).groupBy("row")
    findings = (
        spans_by_row.agg(F.sort_array(F.collect_list(span)).alias("spans"))
        .join(row_keys, "row")
        .select(*ROW_KEY, "spans")
    )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        def to_output_span(entry: Column) -> Column:
            return F.struct(
                *(entry[name].alias(name) for name in ("kind", "start", "end", "mask"))
            )

        return {
            "spans": F.coalesce(
                F.transform(finding["spans"], to_output_span), F.array()
            ),
            "clean_text": F.when(finding.isNull(), text_or_empty()).otherwise(
                _mask_spans(finding["spans"])
            ),
        }

    return annotate_documents(docs, content_hash, store(findings), build_output_columns)


def _extract_matches(pattern: str) -> Column:
    return F.regexp_extract_all("text", F.lit(pattern), 0)


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row, with character offsets, per identifier and per term that does not overlap an identifier.

    Terms have a null ``kind``. ``covered`` is the maximum end offset of the identifiers preceding the mention.
    """
    identifier_dfs = []
    for order, (kind, pattern, is_valid) in enumerate(PII_DETECTORS):
        normalised = (
            _extract_digits(F.col("match"))
            if kind in ("card", "phone")
            else F.lower("match")
        )
        labels = {
            "kind": F.lit(kind),
            "order": F.lit(order),
            "mask": F.lit(f"[{kind.upper()}]"),
        }
        valid_matches = _locate_matches(texts, pattern).filter(is_valid(F.col("match")))
        identifier_dfs.append(
            valid_matches.withColumns(
                {**labels, "entity": F.xxhash64(F.lit(kind), normalised)}
            )
        )
    match = F.col("match")
    term_mask = (
        F.when(match.rlike(r"^\p{N}"), "[NUMBER]")
        .when(match.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    terms = _locate_matches(texts, TERM_PATTERN).withColumns(
        {"order": F.lit(len(SPAN_KINDS)), "mask": term_mask, "term": _hash_term(match)}
    )

    def preceding_window(*order_by: Column | str) -> Window:
        return (
            Window.partitionBy("row")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    forward = preceding_window("start", "order")
    backward = preceding_window(F.desc("start"), F.desc("order"))
    identifier_span = F.when(F.col("kind").isNotNull(), F.struct("start", "end"))
    mentions = union_by_name(*identifier_dfs, terms).withColumns(
        {
            "covered": F.coalesce(
                F.max(identifier_span["end"]).over(forward), F.lit(0)
            ),
            "after": F.last(identifier_span, ignorenulls=True).over(backward),
        }
    )
    no_overlap = (F.col("start") >= F.col("covered")) & (
        F.col("end") <= F.coalesce("after.start", "end")
    )
    mentions = mentions.filter(F.col("kind").isNotNull() | no_overlap)
    return mentions.select(
        "row", "start", "end", "covered", "kind", "mask", "entity", "term"
    )


def _locate_matches(texts: DataFrame, pattern: str) -> DataFrame:
    """Return the leftmost regex matches with their offsets, computed as a running sum of gap and match lengths."""
    gap_match_pairs = F.arrays_zip(
        F.split("text", pattern).alias("gap"), _extract_matches(pattern).alias("match")
    )
    matches = texts.select(
        "row", F.posexplode(gap_match_pairs).alias("at", "step")
    ).filter(F.col("step.match").isNotNull())
    matches = matches.select(
        "row",
        "at",
        "step.match",
        (F.length("step.gap") + F.length("step.match")).alias("advance"),
    )
    end = F.sum("advance").over(
        Window.partitionBy("row")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return matches.select(
        "row", "match", (end - F.length("match")).alias("start"), end.alias("end")
    )


def _hash_term(term: Column) -> Column:
    return F.xxhash64(F.lower(term))


def _explode_distinct_terms() -> Column:
    return F.explode(
        F.array_distinct(F.transform(_extract_matches(TERM_PATTERN), _hash_term))
    ).alias("term")


def _compute_disclosure_scores(
    texts: DataFrame,
    pii_texts: DataFrame,
    mentions: DataFrame,
    thresholds: DisclosureThresholds,
) -> DataFrame:
    """Return the terms with enough support whose maximum ``disclosure`` is at least ``thresholds.generalise``.

    A term co-occurs with every entity in its document, regardless of distance and even if it is part of an
    identifier. A pair is pruned only when the term and entity document frequencies show it cannot reach the threshold.
    """
    n_docs = texts.count()
    term_freq = F.col("with_term")
    entity_freq = F.col("with_entity")

    def may_reach_threshold(joint_count: Column, entity_count: Column) -> Column:
        # Solve the threshold for the joint count, rounding down so floating-point error never prunes a valid pair.
        return joint_count >= F.floor(
            term_freq * F.pow(entity_count / n_docs, max(1 - thresholds.generalise, 0))
        )

    distinct_texts = pii_texts.groupBy("content").agg(
        F.min("row").alias("row"), F.sum("copies").alias("copies")
    )
    entities = store(
        _build_entity_occurrences(
            mentions, distinct_texts.drop("content"), thresholds.min_texts
        )
    )
    entity_texts = pii_texts.select("row", "text").join(
        entities.select("row", "copies").distinct(), "row"
    )
    terms = store(entity_texts.select("row", "copies", _explode_distinct_terms()))

    # Upper bound: assume a single entity occurs in exactly the documents where the term co-occurs with any entity.
    max_joint_freq = F.col("with_any")
    counts = terms.groupBy("term").agg(
        F.sum("copies").alias("with_any"), F.count("*").alias("texts")
    )
    counts = counts.filter(F.col("texts") >= thresholds.min_texts).drop("texts")
    counts = counts.join(
        texts.select(_explode_distinct_terms())
        .groupBy("term")
        .agg(F.count("*").alias("with_term")),
        "term",
    )
    terms = store(
        skew_join(
            terms,
            store(counts.filter(may_reach_threshold(max_joint_freq, max_joint_freq))),
            "term",
            "row",
        )
    )

    pairs = skew_join(terms, entities.drop("copies"), "row", "term")
    pairs = pairs.filter(
        may_reach_threshold(F.least(max_joint_freq, entity_freq), entity_freq)
    )
    pairs = pairs.groupBy("entity", "term", "with_entity", "with_term")
    pairs = pairs.agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))

    # PMI = IC + log p(entity | term). An entity present in every document has IC = 0, so its score is null.
    disclosure = 1 + F.try_divide(
        F.log(F.col("together") / term_freq), F.log(n_docs / entity_freq)
    )
    scores = (
        pairs.filter(F.col("texts") >= thresholds.min_texts)
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
    )
    return scores.filter(F.col("disclosure") >= thresholds.generalise)


def _find_other_texts_with_terms(
    texts: DataFrame, pii_texts: DataFrame, terms: CountedFrame
) -> DataFrame:
    """Return the distinct rows not in ``pii_texts`` that contain any of ``terms``, each with a negative ``row`` id."""
    term_matches = broadcast_or_skew_join(
        texts.select("content", _explode_distinct_terms()),
        *terms,
        "term",
        "content",
        "left_semi",
    )
    content_hashes = (
        term_matches.select("content")
        .distinct()
        .join(pii_texts.select("content").distinct(), "content", "left_anti")
    )
    content_hashes, metrics = store_with_metrics(content_hashes, texts=F.count("*"))
    other_texts = broadcast_or_skew_join(
        texts, content_hashes, metrics["texts"], "content", "doc_id", "left_semi"
    ).distinct()
    return store(other_texts.withColumn("row", -1 - F.monotonically_increasing_id()))


def _build_entity_occurrences(
    mentions: DataFrame, distinct_texts: DataFrame, min_texts: int
) -> DataFrame:
    """Return one row per distinct text and entity, with the entity's document frequency in ``with_entity``.

    Entities in fewer than ``min_texts`` texts are dropped. Entities that occur in exactly the same texts get the same
    score for every term, so they are deduplicated to one representative. This avoids a join explosion between a long
    list of addresses and each of its terms.
    """
    occurrences = store(
        mentions.filter(F.col("kind").isNotNull())
        .select("row", "entity")
        .distinct()
        .join(distinct_texts, "row")
    )
    entities = occurrences.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("texts"),
        F.bit_xor(F.xxhash64("row")).alias("places"),
    )
    entities = entities.filter(F.col("texts") >= min_texts).groupBy(
        "places", "with_entity"
    )
    return skew_join(
        occurrences,
        entities.agg(F.min("entity").alias("entity")).drop("places"),
        "entity",
        "row",
    )


def _mask_spans(spans: Column) -> Column:
    """Replace each span in the text with its mask. The text is sliced as UTF-32 for constant-time offset lookups."""

    def apply_masks(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_start = (4 * start + 1).cast("int")
            byte_length = (4 * (end - start)).cast("int")
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BOM), F.substr(utf32_text, byte_start, byte_length)
                ),
                "UTF-32",
            )

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            prev_end = F.greatest(span["covered"], F.get(spans, i - 1)["end"])
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), span["mask"]),
            )

        return F.concat_ws(
            "",
            F.transform(spans, render_gap_and_mask),
            slice_text(F.array_max(spans["end"]), F.length(text_or_empty())),
        )

    return evaluate_once(F.encode(text_or_empty(), "UTF-32"), apply_masks)
