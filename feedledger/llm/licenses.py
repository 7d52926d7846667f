"""License detection using an exact set-similarity join between text blocks and license templates.

A *block* ends at a blank line or at a line that ends a sentence, so a notice wrapped over several
lines is one block. A block matches a template if it contains a minimum fraction of the template's
distinct words, ignoring case and order.

The join uses prefix filtering: with words sorted by ascending corpus frequency, two sets with enough
overlap must share a prefix word, so only prefix words are used as join keys. Length and positional
filters prune the candidates, and the rest are verified exactly. See Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008). Only built-in Spark functions are used, and no
text is shuffled.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm.columns import (
    SEPARATOR,
    WORD_CHARACTER,
    join_results,
    let,
    lower_ascii,
    row_key,
    temp_column_name,
    text_or_empty,
    extract_words,
)
from feedledger.llm.license_texts import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)

MIN_CONTAINMENT = 0.8

_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*+\n))"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Detect licenses and add the ``n_words``, ``mentions``, ``labels`` and ``score`` columns.

    ``mentions`` lists every occurrence of one of ``phrases`` as consecutive words, giving the zero-based
    index of its first ``word`` and its ``label``. ``labels`` is the sorted union of those labels and the
    labels of matched templates whose keyword appears in the block. Among templates that share a keyword,
    each block keeps only the best match, ranked by containment, then overlap, then template order.
    ``score`` is 1 if there is a mention, otherwise the highest containment of a retained match, or 0.

    A null or empty text has no words, mentions or labels. Null ids and duplicate rows are scanned
    normally, and input columns with the same names as the output columns are overwritten.
    """
    best_matches_df = (
        _find_template_matches(docs, templates, min_containment)
        .filter("has_keyword")
        .groupBy("row", "block", "keyword")
        .agg(
            F.max(
                F.struct("containment", "overlap", -F.col("template"), "label")
            ).alias("best")
        )
        .groupBy("row")
        .agg(
            F.collect_set("best.label").alias("labels"),
            F.max("best.containment").alias("score"),
        )
    )
    match_col = temp_column_name()
    mentions_df = docs.withColumns(
        {
            "n_words": F.size(extract_words(text_or_empty())).cast("bigint"),
            "mentions": _find_phrase_mentions(text_or_empty(), phrases),
        }
    )
    labels = F.array_union(
        "mentions.label", F.coalesce(F.col(match_col).labels, F.array())
    )
    score = F.when(F.size("mentions") > 0, 1.0).otherwise(
        F.coalesce(F.col(match_col).score, F.lit(0.0))
    )
    joined_df = join_results(
        mentions_df,
        best_matches_df.select("row", F.struct("labels", "score").alias(match_col)),
    )
    return joined_df.withColumns({"labels": F.array_sort(labels), "score": score}).drop(
        match_col
    )


def match_templates(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``doc_id``, ``block``, ``template``, ``label`` and ``containment`` for each matching block-template pair.

    Block and template indices are zero-based. A template with no words never matches, and duplicate
    rows are counted once.
    """
    matches_df = _find_template_matches(docs, templates, min_containment).distinct()
    return matches_df.select("row.doc_id", "block", "template", "label", "containment")


def _find_template_matches(
    docs: DataFrame, templates: Sequence[LicenseTemplate], min_containment: float
) -> DataFrame:
    """Return matching block-template pairs, with one row per shared prefix word that passes the filters."""
    if not 0 < min_containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    word_sets = [
        set(re.findall(f"{WORD_CHARACTER}+", template.text.lower()))
        for template in templates
    ]
    if not any(word_sets):
        raise ValueError("at least one template must have a word")
    min_overlaps = [
        math.ceil(Fraction(str(min_containment)) * len(words)) for words in word_sets
    ]
    word_ranks = _rank_words_by_rarity(docs, set().union(*word_sets))

    template_structs = [
        F.struct(
            F.lit(template_id).alias("template"),
            F.lit(template.label).alias("label"),
            F.lit(word_ranks.get(template.keyword, -1)).alias("keyword"),
            F.lit(min_overlap).alias("needed"),
            F.expr(
                f"array({', '.join(map(str, sorted(map(word_ranks.get, words))))})"
            ).alias("template_words"),
        )
        for template_id, (template, words, min_overlap) in enumerate(
            zip(templates, word_sets, min_overlaps)
        )
        if words
    ]
    templates_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*template_structs))
    )
    template_prefixes_df = templates_df.select(
        "*", _explode_prefix("template", F.col("needed"))
    )

    # Words that appear in no template cannot contribute to the overlap, so drop them from the blocks.
    blocks_df = docs.select(row_key().alias("row"), "text").select(
        "row",
        F.posexplode(F.split(F.lower(text_or_empty()), _BLOCK_END_PATTERN)).alias(
            "block", "text"
        ),
    )
    known_words = F.array_distinct(
        F.filter(extract_words(F.col("text")), lambda word: word.isin(list(word_ranks)))
    )
    words_by_freq_desc = F.split(F.lit(" ".join(reversed(word_ranks))), " ")
    block_ranks = F.transform(
        known_words,
        lambda word: (
            len(word_ranks) - F.array_position(words_by_freq_desc, word)
        ).cast("int"),
    )
    blocks_df = blocks_df.select(
        "row", "block", F.sort_array(block_ranks).alias("block_words")
    )
    global_min_overlap = F.lit(min(filter(None, min_overlaps)))
    block_prefixes_df = blocks_df.select(
        "*", _explode_prefix("block", global_min_overlap)
    )

    length_filter = F.size("block_words") >= F.col("needed")
    positional_filter = F.expr(
        "least(size(block_words) - block_place, size(template_words) - template_place) >= needed"
    )
    return (
        # Safe to broadcast: the templates are an in-memory list whose size does not depend on the corpus.
        block_prefixes_df.join(F.broadcast(template_prefixes_df), "word")
        .filter(length_filter & positional_filter)
        .withColumn(
            "overlap", F.size(F.array_intersect("block_words", "template_words"))
        )
        .filter("overlap >= needed")
        .selectExpr(
            *("row", "block", "template", "label", "keyword", "overlap"),
            "overlap / size(template_words) AS containment",
            "array_contains(block_words, keyword) AS has_keyword",
        )
    )


def _rank_words_by_rarity(docs: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """Rank template words by ascending corpus frequency. Only one count per template word is collected to the driver."""
    words_df = docs.select(
        F.explode(extract_words(F.lower(text_or_empty()))).alias("word")
    )
    counts = dict(
        words_df.filter(F.col("word").isin(list(vocabulary)))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
        )
    }


def _explode_prefix(side: str, min_overlap: Column) -> Column:
    """Explode the first ``size - min_overlap + 1`` words of a block or template into (position, word) rows."""
    prefix_length = F.greatest(F.size(f"{side}_words") - min_overlap + 1, F.lit(0))
    return F.posexplode(F.slice(f"{side}_words", 1, prefix_length)).alias(
        f"{side}_place", "word"
    )


def _find_phrase_mentions(text: Column, phrases: Mapping[str, str]) -> Column:
    """Return the word index and label of each phrase occurrence. Only texts that pass a regex prefilter are tokenized."""

    def find_occurrences(words: Column, phrase: str) -> Column:
        def match_at(_: Column, index: Column) -> Column:
            ngram = F.concat_ws(
                " ",
                *(
                    F.get(words, index + offset)
                    for offset in range(len(phrase.split()))
                ),
            )
            mention = F.struct(
                index.cast("bigint").alias("word"),
                F.lit(phrases[phrase]).alias("label"),
            )
            return F.when(ngram == phrase, mention)

        return F.array_compact(F.transform(words, match_at))

    empty_mentions = F.array().cast("array<struct<word: bigint, label: string>>")
    separator_pattern = f"{SEPARATOR}++"
    prefilter_pattern = "(?i)" + "|".join(
        separator_pattern.join(map(re.escape, phrase.split())) for phrase in phrases
    )
    all_words = extract_words(lower_ascii(text))
    mentions = let(
        all_words,
        lambda words: F.concat(
            empty_mentions, *(find_occurrences(words, phrase) for phrase in phrases)
        ),
    )
    return F.when(text.rlike(prefilter_pattern), F.sort_array(mentions)).otherwise(
        empty_mentions
    )
