"""Test the filtered join against a brute-force comparison of every block with every license template."""

import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from feedledger.llm import queries
from feedledger.llm.license_texts import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from feedledger.llm.licenses import match_templates, scan_licenses
from tests.llm import plain
from tests.llm.corpora import documents
from tests.support import to_multiset, records


def expected_license_row(doc_id, text):
    words = plain.split_normalized_words(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start, ngram in enumerate(plain.runs(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_scan_matches_reference(spark, corpus):
    result = records(queries.license_scan(spark, corpus.folder))
    columns = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    assert to_multiset(result, *columns) == Counter(
        expected_license_row(*row) for row in corpus.rows
    )
    for row in result:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0.8 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


@pytest.mark.parametrize("containment", ["0.3", "0.7", "1"])
def test_filtered_join_matches_brute_force(spark, containment):
    rng = Random(containment)
    vocabulary = [f"w{i}" for i in range(25)]

    def generate_sentence(max_words):
        return " ".join(
            rng.choices(vocabulary, range(1, 26), k=rng.randint(0, max_words))
        )

    templates = [
        LicenseTemplate(f"t{i}", "w24", generate_sentence(14)) for i in range(12)
    ]
    rows = [
        (
            doc_id,
            rng.choice([".\n", "\n \n", "?\r\n", "\n"]).join(
                generate_sentence(20) for _ in range(4)
            ),
        )
        for doc_id in range(80)
    ]
    expected = Counter(
        (
            doc_id,
            block_index,
            template_index,
            len(template_words & set(plain.split_normalized_words(block)))
            / len(template_words),
        )
        for doc_id, text in rows
        for block_index, block in enumerate(
            re.split(r"(?<=[.?])\n|(?<=[.?]\r)\n|\n(?= *\n)", text)
        )
        for template_index, template_words in enumerate(
            set(template.text.split()) for template in templates
        )
        if template_words
        and len(template_words & set(plain.split_normalized_words(block)))
        >= Fraction(containment) * len(template_words)
    )
    matches_df = match_templates(
        documents(spark, rows + rows[:3]), templates, float(containment)
    )
    assert (
        expected
        and to_multiset(matches_df, "doc_id", "block", "template", "containment")
        == expected
    )


def test_notices_are_labelled_without_matching_similar_licenses(spark):
    expected_labels = {
        template.text: [template.label] for template in LICENSE_TEMPLATES
    }
    expected_labels[
        "This program is LICENSED under the terms of\n * the GNU General Public\n * License (version 2)."
    ] = ["gpl-2"]
    reworded_notice = "Under the GNU General Public Licence, version 3, it is licensed. All rights reserved"
    expected_labels[reworded_notice] = ["all-rights-reserved", "gpl-3"]
    expected_labels["Released under the Acme license."] = []
    expected_labels["All is well.\nYour rights.\nSeats reserved."] = []
    result = records(
        scan_licenses(documents(spark, [(1, text) for text in expected_labels]))
    )
    assert {row["text"]: row["labels"] for row in result} == expected_labels
