"""PII detection and masking using bootstrapped contextual extraction.

Strict rules match the *seeds*: e-mail and IP addresses, card and phone numbers, and credentials. A loose
rule matches *candidates*: anything else that looks like an identifier. The words around a seed or
candidate are its context *patterns*. Patterns and distinct values form a corpus-wide bipartite graph.

Confidence is propagated through that graph, as in Agichtein and Gravano, "Snowball" (2000). A pattern is
scored from the values it co-occurs with; a value takes the confidence of its best pattern, decayed for
each hop from the seeds. Once a candidate value occurs with a trusted pattern, every occurrence of it is
reported. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.llm.columns import (
    join_results,
    let,
    row_key,
    temp_column_name,
    text_or_empty,
)
from feedledger.operators.groups import skew_aware_join
from feedledger.sinks.locations import spool

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARACTERS = 48
_CHUNK_CHARACTERS = 1024


@dataclass(frozen=True)
class BootstrapParams:
    """Parameters for propagating confidence from the seeds.

    A pattern's confidence is the sum of its distinct values' confidences divided by (their count +
    ``doubt``). This smoothing keeps low-support patterns from scoring high. A pattern that reaches
    ``min_confidence`` is trusted and passes its confidence, multiplied by ``decay``, to its values.
    Propagation runs ``iterations`` times.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0
    decay: float = 0.95


class _PiiRule(NamedTuple):
    """A detection rule: a cheap prefilter regex (``sign``), the full regex (``shape``) and a validator for matches."""

    sign: str
    shape: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


# Possessive quantifiers and lookbehinds give the same matches as the plain regexes, in linear time and constant stack space.
_RULES = {
    "email": _PiiRule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _PiiRule(
        r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": _PiiRule("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _PiiRule(
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    # An AWS access key id, or a long value that contains a digit and is assigned to a name such as "password".
    "secret": _PiiRule(
        "[=:]|AKIA",
        r"(?<!\w)(?=[\w/+-]{12})(?:AKIA[A-Z0-9]{16}|(?<=(?i:password|secret|token|key) ?[=:] ?[\x22']?)[\w/+-]++)",
        lambda value: value.rlike("^AKIA|[0-9]"),
    ),
    # Alphanumeric runs joined by punctuation or by a space between digits; must contain "@" or at least four digits.
    DISCOVERED_KIND: _PiiRule(
        "[0-9@]",
        r"(?<![\w.%+@/-])(?=[A-Za-z_.%+/-]*+[0-9@])[+@]?+\w++(?:(?:[.%+@/-]|(?<=[0-9]) (?=[0-9]))\w++)*+",
        lambda value: (F.length(value) >= 6)
        & (value.contains("@") | (F.length(_extract_digits(value)) >= 4)),
    ),
}

PII_KINDS = tuple(_RULES)
SEED_KINDS = PII_KINDS[:-1]
PERSONAL_KINDS = ("email", "ip", "card", "phone")


def find_pii(
    docs: DataFrame, bootstrap: BootstrapParams = BootstrapParams()
) -> DataFrame:
    """Add ``spans``, an array of ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive).

    Spans are sorted by start, then in ``PII_KINDS`` order. Spans of the same kind never overlap, and a
    discovered span never overlaps a seed. A match that fails validation is dropped without retrying its
    substrings. Null or empty text has no spans. Duplicate texts add no weight to a pattern, null ids
    are treated like any other id, and an existing ``spans`` column is overwritten.
    """
    return _with_spans(docs, bootstrap, "spans")


def mask_pii(
    docs: DataFrame, bootstrap: BootstrapParams = BootstrapParams()
) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a mask for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask with the kind of the first. All rows and other columns
    are preserved, and text without spans (including null) is unchanged.
    """
    spans_column = temp_column_name()
    spans = F.col(spans_column)
    text = F.col("text").cast("string")
    masked = F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(text)
    return (
        _with_spans(docs, bootstrap, spans_column)
        .withColumn("text", masked)
        .drop(spans_column)
    )


def learn_patterns(
    docs: DataFrame, bootstrap: BootstrapParams = BootstrapParams()
) -> DataFrame:
    """Return the trusted patterns for review: ``pattern`` (``<>`` marks the value), ``values`` and ``confidence``."""
    return _propagate_confidence(spool(_extract_mentions(docs)), bootstrap)[0]


def _with_spans(
    docs: DataFrame, bootstrap: BootstrapParams, output_column: str
) -> DataFrame:
    mentions = spool(_extract_mentions(docs))
    accepted_values = _propagate_confidence(mentions, bootstrap)[1].select("value")
    discovered = skew_aware_join(
        mentions.filter("NOT is_seed"), accepted_values, ["value"], "left_semi"
    )

    def resolve_kind(span: Column) -> Column:
        return F.struct(
            F.lit(list(PII_KINDS))[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rule", "end")))
    pii_mentions = mentions.filter("is_seed").unionByName(discovered)
    spans = pii_mentions.groupBy("row").agg(
        F.transform(sorted_spans, resolve_kind).alias(output_column)
    )
    return join_results(docs, spans).withColumn(
        output_column, F.coalesce(output_column, F.array())
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract the seeds and candidates of each distinct row, with their offsets, hashed values and context patterns."""
    texts = docs.select(row_key().alias("row"), text_or_empty().alias("text")).filter(
        F.col("text").rlike("[0-9@]|AKIA")
    )
    matches = texts.select(
        "row",
        F.inline(
            F.concat(*map(_find_rule_matches, range(len(PII_KINDS)), _RULES.values()))
        ),
    ).distinct()

    # Splitting a text on the matches yields the gaps between them; offsets are a running sum of gap and match lengths.
    row_window = Window.partitionBy("row")
    running_window = row_window.orderBy("rule", "number").rowsBetween(
        Window.unboundedPreceding, 0
    )
    consumed_length = F.col("gap") + F.col("length")
    rule_base_offset = F.max(
        F.when(F.col("number") == 0, F.col("passed") - consumed_length)
    ).over(running_window)
    with_offsets = (
        matches.withColumn("passed", F.sum(consumed_length).over(running_window))
        .withColumn("end", F.col("passed") - rule_base_offset)
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "is_seed": F.col("rule") < len(SEED_KINDS),
            }
        )
        .filter("value IS NOT NULL")
    )
    max_seed_end = F.max(F.when(F.col("is_seed"), F.col("end"))).over(
        row_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(F.col("is_seed"), F.col("start"))).over(
        row_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (max_seed_end > F.col("start")) | (next_seed_start < F.col("end")), F.lit(False)
    )
    mentions = with_offsets.withColumn("on_a_seed", overlaps_seed).filter(
        "is_seed OR NOT on_a_seed"
    )
    return mentions.select(
        "row",
        "rule",
        "start",
        "end",
        "is_seed",
        "value",
        _build_context_patterns().alias("patterns"),
    )


def _find_rule_matches(number: int, rule: _PiiRule) -> Column:
    """Return a rule's leftmost non-overlapping matches. ``value`` is a hash of the match, or null if it is invalid."""
    text = F.col("text")

    def build_match_struct(gaps: Column, value: Column, index: Column) -> Column:
        return F.struct(
            F.lit(number).alias("rule"),
            index.alias("number"),
            F.length(gaps[index]).alias("gap"),
            F.length(value).alias("length"),
            F.when(rule.is_valid(value), F.xxhash64(F.lower(value))).alias("value"),
            F.right(gaps[index], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(gaps[index + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    values = F.regexp_extract_all(text, F.lit(rule.shape), 0)
    matches = let(
        F.split(text, rule.shape),
        lambda gaps: F.transform(values, partial(build_match_struct, gaps)),
    )
    return F.when(text.rlike(rule.sign), matches).otherwise(F.array())


def _build_context_patterns() -> Column:
    """Build patterns from one word before, two words before and two words after a value (same line, punctuation kept)."""
    before, after = (
        F.regexp_replace(F.lower(side), r"[ \t]+", " ") for side in ("before", "after")
    )
    word, separator = r"\p{L}++", r"[^\p{L}\n]*+"
    contexts = [
        (F.regexp_substr(before, F.lit(rf"{word}{separator}\z")), F.lit("<>")),
        (
            F.regexp_substr(before, F.lit(rf"{word}{separator}{word}{separator}\z")),
            F.lit("<>"),
        ),
        (
            F.lit("<>"),
            F.regexp_substr(after, F.lit(rf"\A{separator}{word}{separator}{word}")),
        ),
    ]
    return F.array_compact(F.array(*(F.concat(*parts) for parts in contexts)))


def _propagate_confidence(
    mentions: DataFrame, bootstrap: BootstrapParams
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the non-seed values that occur with them."""
    if bootstrap.iterations < 1:
        raise ValueError("bootstrapping needs at least one iteration")
    occurrences = mentions.select(
        "value", "is_seed", F.explode("patterns").alias("pattern")
    )
    edges = spool(
        occurrences.groupBy("pattern", "value").agg(
            F.bool_or("is_seed").alias("is_seed")
        )
    )
    # Seed confidence is fixed at 1, so the seeds' contribution to each pattern is computed once, outside the loop.
    support = spool(
        edges.groupBy("pattern").agg(
            F.count("*").alias("values"), F.count_if("is_seed").alias("weight")
        )
    )
    candidate_edges = edges.filter("NOT is_seed").drop("is_seed")

    evidence = support
    for _ in range(bootstrap.iterations):
        totals = evidence.groupBy("pattern").agg(
            F.sum("values").alias("values"), F.sum("weight").alias("weight")
        )
        confidence = F.col("weight").cast("double") / (
            F.col("values") + bootstrap.doubt
        )
        trusted_patterns = totals.select(
            "pattern", "values", confidence.alias("confidence")
        )
        trusted_patterns = spool(
            trusted_patterns.filter(F.col("confidence") >= bootstrap.min_confidence)
        )
        # Decimal sums are order-independent, so threshold comparisons do not depend on partitioning.
        weight = (
            (bootstrap.decay * F.max("confidence"))
            .cast("decimal(10,9)")
            .alias("weight")
        )
        accepted_values = (
            skew_aware_join(candidate_edges, trusted_patterns, ["pattern"], "inner")
            .groupBy("value")
            .agg(weight)
        )
        propagated_weights = skew_aware_join(
            candidate_edges, accepted_values, ["value"], "inner"
        ).select("pattern", "weight")
        evidence = support.unionByName(propagated_weights, allowMissingColumns=True)
    return trusted_patterns, accepted_values


def _mask_spans(text: Column, spans: Column) -> Column:
    """Mask the spans in ``text``, merging overlaps.

    With starts and ends sorted independently, a span opens a new mask only if the previous end is at or before its start.
    """

    def build_masked_text(chunks: Column, ends: Column) -> Column:
        # Spark scans a string to resolve an offset, so slice from short chunks rather than from the full text.
        def slice_text(start: Column, end: Column) -> Column:
            chunk_indices = F.sequence(
                *((offset / _CHUNK_CHARACTERS).cast("int") for offset in (start, end))
            )
            joined_chunks = F.array_join(
                F.transform(chunk_indices, lambda index: F.get(chunks, index)), ""
            )
            return F.substring(
                joined_chunks,
                (start % _CHUNK_CHARACTERS + 1).cast("int"),
                (end - start).cast("int"),
            )

        def render_gap_and_mask(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                previous_end <= span.start,
                F.concat(slice_text(previous_end, span.start), mask),
            )

        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_mask), ""),
            slice_text(F.array_max(ends), F.length(text)),
        )

    text_chunks = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0
    )
    return let(
        text_chunks,
        lambda chunks: let(
            F.sort_array(spans["end"]), lambda ends: build_masked_text(chunks, ends)
        ),
    )
