"""License detection using only built-in Spark functions.

Running hundreds of regexes on every text would be too slow, so rules are prefiltered by their
required keywords, which leaves most texts with no candidate rules. In the remaining texts, each
word is prefixed with its index so that every match includes its own span. All processing is
row-wise and requires no shuffle.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_size,
    array_union,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tallyfit.llm.expressions import constant, let
from tallyfit.llm.license_rules import RULES, Rule

# Words are runs of digits, ASCII letters and non-ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NUMBER = r"<\d+>"
_RULE_FIELDS = ("place", "priority", "label", "confidence", "base")
_RULE_TYPE = (
    "array<struct<keywords: array<array<string>>, regex: string, label: string, priority: int,"
    " confidence: double, base: boolean, place: int>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect license statements in the full text of each ``doc_id, text`` row.

    A-Z are lowercased, and positions are 0-based word offsets. Returns ``doc_id``, ``n_words`` and

    - ``detections``: the ``label``, ``start``, ``end`` and ``confidence`` of each unsuppressed
      match. A match is suppressed by an overlapping match of higher priority, or by one of equal
      priority that contains it. If both span and priority are equal, the earlier rule wins.
    - ``base_places``: the same fields for all base rule matches, including suppressed ones.
    - ``labels``: the distinct, sorted labels from both arrays.
    - ``score``: the highest detection confidence, or 0 if there are no detections.

    Null text is treated as empty. Duplicate rows are preserved.
    """
    words = array_remove(
        split(_lower_ascii(coalesce("text", lit(""))), _SEPARATORS), ""
    )
    max_match_words = max((rule.pattern.count(" ") + 1 for rule in rules), default=1)

    def scan(words: Column) -> Column:
        return let(
            _prefilter_rules(rules, words),
            lambda filtered: build_result(words, filtered),
        )

    def build_result(words: Column, candidate_rules: Column) -> Column:
        # A rule matches at most once per word, so only this many neighbours can overlap a match.
        max_neighbours = max_match_words * array_size(candidate_rules)
        return let(
            _find_matches(words, candidate_rules),
            lambda matches: struct(
                array_size(words).cast("long").alias("n_words"),
                _select_match_fields(
                    _drop_suppressed_matches(matches, max_neighbours)
                ).alias("detections"),
                _select_match_fields(F.filter(matches, lambda match: match.base)).alias(
                    "base_places"
                ),
            ),
        )

    scanned_df = docs.select("doc_id", inline(transform(array(words), scan)))
    labels = sort_array(array_union("detections.label", "base_places.label"))
    score = coalesce(array_max("detections.confidence"), lit(0.0))
    return scanned_df.withColumns({"labels": labels, "score": score})


def keywords(pattern: str) -> list[list[str]]:
    """Extract keyword groups such that every match of the pattern contains a word from each.

    Only required words and alternations are used, so the prefilter has no false negatives.
    """
    simplified = pattern
    while (
        updated := re.sub(r"\(([^()]*)\)(\??)", _simplify_regex_group, simplified)
    ) != simplified:
        simplified = updated
    if re.search(r"\|| [?*+{]", simplified):
        raise ValueError(
            f"alternatives and optional spaces must be in parentheses: {pattern}"
        )
    matches = (
        re.fullmatch(r"([\w©]+)|<([\w,]+)>", token) for token in simplified.split(" ")
    )
    groups = [(match[1] or match[2]).split(",") for match in matches if match]
    if not groups:
        raise ValueError(f"a rule needs at least one obligatory word: {pattern}")
    # Longer words are rarer, so checking them first rejects most texts on the first group.
    return sorted(groups, key=lambda group: -min(map(len, group)))


def _simplify_regex_group(group: re.Match) -> str:
    """Return an empty string for optional whole words, ``<a,b>`` for word choices, else ``~``."""
    body, is_optional = group[1], bool(group[2])
    before = group.string[: group.start()]
    after = group.string[group.end() :]
    is_leading = body.endswith(" ") and before[-1:] in ("", " ")
    is_trailing = body.startswith(" ") and after[:1] in ("", " ")
    alternatives = body.split("|")
    if is_optional and is_leading and all(alt.endswith(" ") for alt in alternatives):
        return ""
    if is_optional and is_trailing and all(alt.startswith(" ") for alt in alternatives):
        return ""
    if not is_optional and all(re.fullmatch(r"\w+", alt) for alt in alternatives):
        return f"<{','.join(alternatives)}>"
    return "~"


def _lower_ascii(text: Column) -> Column:
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _prefilter_rules(rules: Sequence[Rule], words: Column) -> Column:
    """Return the rules whose required keywords appear in ``words``."""
    rows = [
        rule._asdict()
        | {
            "keywords": keywords(rule.pattern),
            # Use a lookahead so each match consumes only one character and matches can overlap.
            "regex": rf"<(?=(\d+>{rule.pattern.replace(' ', _NUMBER)}<\d+)>)",
            "place": rule_index,
        }
        for rule_index, rule in enumerate(rules)
    ]
    vocabulary = sorted(
        {word for row in rows for group in row["keywords"] for word in group}
    )

    def filter_by_keywords(hits: Column) -> Column:
        return F.filter(
            constant(rows, _RULE_TYPE),
            lambda rule: forall(
                rule.keywords, lambda group: arrays_overlap(group, hits)
            ),
        )

    return let(
        array_intersect(words, constant(vocabulary, "array<string>")),
        filter_by_keywords,
    )


def _find_matches(words: Column, rules: Column) -> Column:
    """Return all matches of the prefiltered rules, sorted by start position."""

    def match_rule(text: Column, rule: Column) -> Column:
        return transform(
            regexp_extract_all(text, rule.regex),
            lambda match: struct(
                substring_index(match, ">", 1).cast("long").alias("start"),
                substring_index(match, "<", -1).cast("long").alias("end"),
                *(rule[name].alias(name) for name in _RULE_FIELDS),
            ),
        )

    def match_all_rules(text: Column) -> Column:
        return sort_array(
            flatten(transform(rules, lambda rule: match_rule(text, rule)))
        )

    indexed_words = transform(
        array_append(words, ""),
        lambda word, index: concat(lit("<"), index.cast("string"), lit(">"), word),
    )
    return let(
        when(array_size(rules) > 0, array_join(indexed_words, "")), match_all_rules
    )


def _drop_suppressed_matches(matches: Column, max_neighbours: Column) -> Column:
    """Return the labelled matches that are not suppressed by a neighbouring match."""

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other.start < match.end) & (match.start < other.end)
        contains = (other.start <= match.start) & (match.end <= other.end)
        wins_tie = (other.end - other.start > match.end - match.start) | (
            other.place < match.place
        )
        wins_on_priority = overlaps & (other.priority > match.priority)
        return wins_on_priority | contains & wins_tie & (
            other.priority == match.priority
        )

    def should_keep(match: Column, index: Column) -> Column:
        last_index = least(index + max_neighbours, array_size(matches) - 1)
        neighbour_indices = sequence(
            greatest(index - max_neighbours, lit(0)), last_index
        )
        is_suppressed = exists(
            neighbour_indices, lambda i: suppresses(get(matches, i), match)
        )
        return match.label.isNotNull() & ~is_suppressed

    return F.filter(matches, should_keep)


def _select_match_fields(matches: Column) -> Column:
    fields = ("label", "start", "end", "confidence")
    return transform(
        matches, lambda match: struct(*(match[f].alias(f) for f in fields))
    )
