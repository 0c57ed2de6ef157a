"""Tests for the license scan against a brute-force reference that tries every rule at every word."""

import random
import re

import pytest

from tallyfit.llm import queries
from tallyfit.llm.license_rules import RULES, Rule
from tallyfit.llm.licenses import keywords, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    lower_ascii,
)
from tests.support import get_physical_plan

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Synthetic license notices mapped to their expected labels.
EXPECTED_LICENSES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0": ["apache-2"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the GNU Lesser General Public License v2.1 applies": ["lgpl-2.1"],
    "GNU Affero General Public License, version 3": ["agpl-3"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA": ["cc-by-nc", "cc-by-nc-sa"],
    "This is not released under the GPL.": [],
    "It is not licensed under the MIT license.": ["mit"],
    "Copyright © 2020 Someone. All rights reserved.": ["copyright", "reserved"],
    "Wir fahren mit dem Zug, submit license, cc by ncé": [],
}


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_rule_matches(text, rules):
    normalised = f" {' '.join(split_words(text))} "
    matches = [
        (
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end(1)),
            rule_index,
            rule,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?=({rule.pattern}) )", normalised, re.ASCII)
    ]

    def is_suppressed(start, end, rule_index, rule):
        return any(
            other_rule.priority > rule.priority
            and other_start < end
            and start < other_end
            or other_rule.priority == rule.priority
            and other_start <= start
            and end <= other_end
            and (other_start - other_end, other_index) < (start - end, rule_index)
            for other_start, other_end, other_index, other_rule in matches
        )

    return [
        (rule.label, start, end, rule.confidence)
        for start, end, rule_index, rule in sorted(matches)
        if rule.label and not is_suppressed(start, end, rule_index, rule)
    ]


def generate_matching_text(pattern, rng):
    def choose_alternative(match):
        skip_group = match[1].startswith("?!") or match[2] and rng.random() < 0.5
        return "" if skip_group else rng.choice(match[1].split("|"))

    text = pattern.replace(r"\w+", "word").replace(r"\d", "7").replace("s?", "s")
    text = re.sub(r"\[(.).*?\]", r"\1", text)
    while "(" in text:
        text = re.sub(r"\(([^()]*)\)(\??)", choose_alternative, text)
    return text


def test_notices_get_expected_labels(spark):
    actual = scan_licenses(
        create_documents_df(spark, enumerate(EXPECTED_LICENSES))
    ).collect()
    assert (
        dict(zip(EXPECTED_LICENSES, (row.labels for row in actual)))
        == EXPECTED_LICENSES
    )
    assert [row.score for row in actual[:3]] == [0.9, 0.8, 1.0] and actual[
        -1
    ].score == 0


def test_keyword_prefilter_and_context_window_miss_no_matches(spark):
    rng = random.Random(0)
    patterns = [rule.pattern for rule in RULES] * 3
    examples = [generate_matching_text(pattern, rng) for pattern in patterns]
    assert all(map(re.fullmatch, patterns, examples))
    texts = examples + [
        rng.choice(" -\n").join(rng.sample(examples, 8)).title() for _ in range(60)
    ]
    actual = scan_licenses(create_documents_df(spark, enumerate(texts))).collect()
    assert [row.detections for row in actual] == [
        reference_rule_matches(text, RULES) for text in texts
    ]


def test_overlaps_are_resolved_by_priority_containment_and_rule_order(spark):
    rule_specs = [
        ("first", "a b", 1),
        ("twin", "a b", 1),
        ("inner", "b", 1),
        ("beside", "b c", 1),
    ]
    rule_specs += [("strong", "d", 2), ("weak", "c d e", 1), ("echo", "x x", 1)]
    rules = [Rule(*spec, confidence=0.5) for spec in rule_specs]
    (actual,) = scan_licenses(
        create_documents_df(spark, [(1, "a b c d e x x x")]), rules
    ).collect()
    expected = [("first", 0), ("beside", 1), ("strong", 3), ("echo", 5), ("echo", 6)]
    assert [match[:2] for match in actual.detections] == expected


def test_query_counts_base_phrases(spark, sample_dir, sample_documents):
    result = queries.license_labels(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert len(rows_by_id) == len(sample_documents) and any(
        row.n_base for row in rows_by_id.values()
    )
    for doc in sample_documents:
        words, row = split_words(doc["text"]), rows_by_id[doc["doc_id"]]
        labels_by_position = {
            start: label
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        first = min(labels_by_position, default=None)
        last = max(labels_by_position, default=None)
        labels = ",".join(sorted(set(labels_by_position.values())))
        assert row[1:6] == (len(words), len(labels_by_position), first, last, labels)
        assert (
            set(labels_by_position.values()) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )


def test_edge_case_rows_are_fully_scanned(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "UNDER THE M\u0130T LICENSE",
        generate_long_text() + " cc_by_nc" * 3000,
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    actual = scanned_df.collect()
    assert [row.n_words for row in actual] == [len(split_words(text)) for text in texts]
    assert [len(row.base_places) for row in actual] == [0] * (len(texts) - 1) + [3000]
    assert actual[-1].base_places[-1].end == actual[-1].n_words
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("pattern", ["mit|bsd", r"\w+", "cc ?by"])
def test_rejects_patterns_without_prefilter_keywords(pattern):
    with pytest.raises(ValueError):
        keywords(pattern)
