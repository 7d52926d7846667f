"""Benchmark decontamination using a set similarity join with prefix filtering.

Each benchmark *passage* (consecutive words of an item) and each document *span* of the same length is
represented as a set of word shingles. With shingles sorted by ascending corpus frequency, two sets with
enough overlap must share a shingle in their prefixes, so only the prefixes are joined. Length and
positional filters prune the candidates, and the rest are verified against the shingle text. See
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

The corpus is tokenized once. Only shingles that also occur in the benchmark are passed downstream.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.llm.columns import (
    join_results,
    lower_ascii,
    row_key,
    temp_column_name,
    text_or_empty,
    extract_words,
)
from feedledger.operators.groups import skew_aware_join
from feedledger.sinks.locations import spool


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document span to a benchmark passage.

    A passage is ``window`` consecutive words of an item, or the whole item if it is shorter and non-empty.
    A span of the same length must contain at least the fraction ``containment`` of the passage's distinct
    shingles of ``shingle`` words. At 1, the order must also match, so only exact matches count.
    A large window with a containment of 0.8 finds edited copies of whole items.

    The 8-byte hashes of the benchmark's shingles are broadcast if there are at most
    ``broadcast_shingles``. Above that threshold a shuffle join is used, with the same result.
    """

    window: int = 13
    containment: float = 1.0
    shingle: int = 5
    broadcast_shingles: int = 4_000_000

    def __post_init__(self):
        if not (0 < self.containment <= 1 and self.window >= 1 and self.shingle >= 1):
            raise ValueError(
                "containment must be above 0 and at most 1, and window and shingle at least 1"
            )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    min_percent: int = 5,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``n_hit`` counts the words covered by any passage match, and ``item_ids`` lists the matched items,
    sorted as strings. A document is contaminated if it has a match and at least ``min_percent``
    percent of its words are covered. Matching is case-insensitive for ASCII letters only.

    Null or empty document and item texts have no words, and an empty benchmark matches nothing.
    Duplicate items count once; an item with a null id counts toward ``n_hit`` but is not listed. Duplicate
    documents get identical results, and output columns overwrite input columns of the same name.
    """
    return join_results(
        docs, _aggregate_contamination(docs, benchmark, rule, min_percent)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated, preserving the input schema."""
    join_key = temp_column_name()
    totals = _aggregate_contamination(docs, benchmark, rule, min_percent)
    # Materialize the keys so Spark knows their size and, if they are small enough to broadcast, avoids shuffling the texts.
    contaminated_keys = spool(
        totals.filter("contaminated").select(F.col("row").alias(join_key))
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per match and item: ``doc_id``, ``item_id``, ``passage``, ``start``, ``end``, ``containment``.

    ``start`` and ``end`` are zero-based word offsets in the document, end exclusive. Duplicate rows count once.
    """
    return _search(docs, benchmark, rule)[1].select(
        "row.doc_id", "item_id", "passage", "start", "end", "containment"
    )


def _aggregate_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, min_percent: int
) -> DataFrame:
    word_counts, matches = _search(docs, benchmark, rule)
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_window)),
        F.lit(0),
    )
    hits = matches.select("row", "item_id", new_words.alias("new_words"))
    totals = (
        word_counts.unionByName(hits, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            F.coalesce(F.sum("new_words"), F.lit(0)).alias("n_hit"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return totals.withColumn("contaminated", is_contaminated)


def _search(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document word counts and the passage matches."""
    passages = spool(_build_passages(benchmark, rule))
    distinct_passages = passages.drop("item_id").distinct()
    # An item shorter than a shingle becomes one shorter shingle, so there are at most ``rule.shingle`` widths.
    min_overlap_by_width = dict(
        passages.groupBy("width").agg(F.min("needed")).collect()
    ) or {rule.shingle: 1}

    doc_shingles = spool(
        _scan_shingles(docs, passages, sorted(min_overlap_by_width), rule)
    )
    shared_shingles = doc_shingles.filter("shingle IS NOT NULL").drop("n_words")
    frequencies = spool(
        shared_shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    )
    span_prefixes = _build_span_prefixes(
        skew_aware_join(shared_shingles.distinct(), frequencies, ["shingle"]),
        min_overlap_by_width,
        rule,
    )

    candidates = skew_aware_join(
        span_prefixes,
        _build_passage_prefixes(distinct_passages, frequencies),
        ["shingle"],
        "inner",
    )
    length_filter = F.col("stretch_size") >= F.col("needed")
    positional_filter = F.expr(
        "least(stretch_size - stretch_rank, size - rank) >= needed"
    )
    verified = _verify_candidates(
        candidates.filter(length_filter & positional_filter), rule
    )
    matches = skew_aware_join(
        verified, passages.select("passage", "item_id").distinct(), ["passage"], "inner"
    )
    return doc_shingles.filter("position = 0").select("row", "n_words"), matches


def _build_passages(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"),
        extract_words(lower_ascii(text_or_empty())).alias("words"),
    )
    words = F.col("words")
    ngrams = items.filter(F.size(words) > 0).select(
        "item_id", F.explode(_runs(words, rule.window)).alias("words")
    )
    passages = ngrams.select(
        "item_id",
        F.array_join(words, " ").alias("passage"),
        F.least(F.size(words), F.lit(rule.shingle)).alias("width"),
        F.transform(
            _runs(words, rule.shingle), lambda ngram: F.array_join(ngram, " ")
        ).alias("shingles"),
    )
    passages = passages.withColumn("size", F.size(F.array_distinct("shingles")))
    return passages.withColumn(
        "needed", F.ceil(F.col("size") * F.lit(rule.containment).cast("decimal(10,9)"))
    )


def _runs(words: Column, length: int) -> Column:
    """Return all n-grams of ``length`` words, or a single n-gram of all the words if there are fewer."""
    length = F.least(F.size(words), F.lit(length))
    starts = F.sequence(F.lit(0), F.size(words) - length)
    return F.transform(
        starts,
        lambda start: F.transform(
            F.sequence(start, start + length - 1), lambda i: words[i]
        ),
    )


def _scan_shingles(
    docs: DataFrame, passages: DataFrame, widths: list[int], rule: MatchRule
) -> DataFrame:
    """Return the document shingles whose hash occurs in the benchmark, plus a row at position 0 for every document."""
    benchmark_hashes = spool(
        passages.select(F.explode("shingles"))
        .select(F.xxhash64("col").alias("known"))
        .distinct()
    )
    benchmark_hashes = (
        F.broadcast(benchmark_hashes)
        if benchmark_hashes.count() <= rule.broadcast_shingles
        else benchmark_hashes.hint("merge")
    )

    tokenized = docs.select(
        row_key().alias("row"),
        extract_words(lower_ascii(text_or_empty())).alias("words"),
    )
    shifted_words = [
        F.slice("words", shift + 1, F.size("words")).alias(f"word{shift}")
        for shift in range(max(widths))
    ]
    ngrams = tokenized.select("row", F.size("words").alias("n_words"), "words").select(
        "row",
        "n_words",
        F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("position", "run"),
    )
    ngrams = ngrams.fillna({"position": 0}).withColumn(
        "width", F.explode(F.lit(widths))
    )
    shingle_words = [
        F.when(F.col("width") > shift, F.col(f"run.word{shift}"))
        for shift in range(max(widths))
    ]
    shingles = ngrams.withColumn("shingle", F.concat_ws(" ", *shingle_words)).drop(
        "run"
    )
    is_shared = F.expr("known IS NOT NULL AND position + width <= n_words")
    return (
        shingles.join(benchmark_hashes, F.xxhash64("shingle") == F.col("known"), "left")
        .filter(is_shared | (F.col("position") == 0))
        .select(
            "row",
            "n_words",
            "position",
            "width",
            F.when(is_shared, F.col("shingle")).alias("shingle"),
        )
    )


def _build_span_prefixes(
    shared_shingles: DataFrame, min_overlap_by_width: dict[int, int], rule: MatchRule
) -> DataFrame:
    """Return the rarest shingles of each span starting at a shared shingle. Other start positions add no overlap."""
    span_window = (
        Window.partitionBy("row", "width")
        .orderBy("position")
        .rangeBetween(0, max(rule.window - rule.shingle, 0))
    )
    span = F.collect_list(F.struct("frequency", "shingle", "position")).over(
        span_window
    )
    spans = shared_shingles.select(
        "row", "width", F.col("position").alias("start"), span.alias("stretch")
    )
    spans = spans.withColumn(
        "ordered", F.array_distinct(F.sort_array("stretch")["shingle"])
    )
    min_overlap = F.map_from_arrays(
        F.lit(list(min_overlap_by_width)),
        F.lit(list(map(int, min_overlap_by_width.values()))),
    )[F.col("width")]
    prefix = F.slice(
        "ordered", 1, F.greatest(F.size("ordered") - min_overlap + 1, F.lit(0))
    )
    return spans.select(
        "row",
        "start",
        "stretch",
        F.size("ordered").alias("stretch_size"),
        F.posexplode(prefix).alias("stretch_rank", "shingle"),
    )


def _build_passage_prefixes(passages: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each passage's ``size - needed + 1`` rarest shingles, omitting those absent from the corpus."""
    passage_shingles = passages.withColumn(
        "shingle", F.explode(F.array_distinct("shingles"))
    )
    frequency_window = Window.partitionBy("passage").orderBy(
        F.asc_nulls_first("frequency"), "shingle"
    )
    ranked = skew_aware_join(passage_shingles, frequencies, ["shingle"]).withColumn(
        "rank", F.row_number().over(frequency_window) - 1
    )
    return ranked.filter("rank <= size - needed AND frequency IS NOT NULL").drop(
        "frequency"
    )


def _verify_candidates(candidates: DataFrame, rule: MatchRule) -> DataFrame:
    """Truncate each span to its passage's length and keep the pairs whose exact overlap satisfies the rule."""

    def is_in_passage(entry: Column) -> Column:
        is_in_range = entry.position < F.col("start") + F.size("shingles")
        return is_in_range & F.array_contains("shingles", entry.shingle)

    matched = candidates.withColumn("common", F.filter("stretch", is_in_passage))
    overlap = F.size(F.array_distinct("common.shingle"))
    is_match = (
        F.col("common.shingle") == F.col("shingles")
        if rule.containment == 1
        else overlap >= F.col("needed")
    )
    return (
        matched.filter(is_match & (F.array_min("common.position") == F.col("start")))
        .select(
            "row",
            "passage",
            "start",
            (F.array_max("common.position") + F.col("width")).alias("end"),
            (overlap / F.col("size")).alias("containment"),
        )
        .distinct()
    )
