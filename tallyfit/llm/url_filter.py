"""Classify URLs using site allow/block rules, falling back to weighted keyword matching."""

import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from tallyfit.llm.batches import map_texts
from tallyfit.llm.url_terms import REJECT_WEIGHT, TERM_WEIGHTS

ALLOW, BLOCK = "allow", "block"
# Rules and terms are serialised into the task closure, so their counts are capped.
MAX_ENTRIES = 1_000_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SEPARATORS = re.compile(r"[\W_]+")


class SiteRule(NamedTuple):
    """An allow/block rule for a ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    weights: Mapping[str, int] = TERM_WEIGHTS,
    reject_weight: int = REJECT_WEIGHT,
) -> DataFrame:
    """Assign each ``page_id, url`` row a ``verdict`` by site rule, falling back to term weight.

    Also returns the ``host``, ``path``, ``rule``, and the matched ``terms`` with their total
    ``weight``. A null URL has no terms and is allowed. Duplicate rows are preserved.
    """
    url = col("url")
    annotated = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        match_site_rule(url, rules).alias("site"),
        url_terms(url, weights).alias("words"),
    )
    term_verdict = when(col("words.weight") >= reject_weight, BLOCK).otherwise(ALLOW)
    verdict = coalesce("site.verdict", term_verdict).alias("verdict")
    return annotated.select("page_id", "host", "path", "site.rule", verdict, "words.*")


def url_host(url: Column | str) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lower-cased. Returns an empty string if there is no host.
    """
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def match_site_rule(url: Column | str, rules: Sequence[SiteRule]) -> Column:
    """Return a struct of the longest matching ``rule`` (host plus path) and its ``verdict``.

    Both fields are null if no rule matches. Ties go to the longer host, then to block rules. The
    cost per URL depends on the rules for its host and parent domains, not on the total rule count.
    """
    _check_size(rules)
    rules_by_host: dict[str, list[SiteRule]] = {}
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict must be {ALLOW} or {BLOCK}, not {rule.verdict}"
            )
        rules_by_host.setdefault(rule.host.encode().lower().decode(), []).append(rule)
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=1)

    def find_best_rule(address: bytes) -> tuple[str | None, str | None]:
        host, slash, rest = address.decode(errors="replace").partition("/")
        labels = host.split(".")[-max_labels:]
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        candidates = (
            rule for domain in domains for rule in rules_by_host.get(domain, ())
        )
        matches = [rule for rule in candidates if (slash + rest).startswith(rule.path)]
        best = max(matches, key=_precedence, default=None)
        return (best.host + best.path, best.verdict) if best else (None, None)

    def match_batch(addresses: list[bytes]) -> pa.Array:
        result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        return pa.array([find_best_rule(address) for address in addresses], result_type)

    address = concat(url_host(url), url_path(url))
    return map_texts(address, lambda: match_batch, "rule string, verdict string")


def url_terms(url: Column | str, weights: Mapping[str, int] = TERM_WEIGHTS) -> Column:
    """Return a struct of the distinct, sorted ``terms`` in the full URL and their total ``weight``.

    One Aho-Corasick pass finds all terms in the percent-decoded, lower-cased URL, with each run
    of punctuation collapsed to a hyphen. A match counts only with no letter on either side, so
    ``casino777`` matches while ``essex`` and ``alphabet`` do not.
    """
    _check_size(weights)
    return map_texts(
        url, lambda: _TermMatcher(weights), "terms array<string>, weight bigint"
    )


def _check_size(entries: Sequence | Mapping) -> None:
    if len(entries) > MAX_ENTRIES:
        raise ValueError(f"at most {MAX_ENTRIES} rules or terms fit in a task")


def _precedence(rule: SiteRule) -> tuple[int, int, bool]:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK


def _normalise_text(text: str) -> str:
    return _SEPARATORS.sub("-", unquote(text).lower()).strip("-")


class _TermMatcher:
    """Per-task Aho-Corasick matcher that finds weighted terms in batches of URLs."""

    def __init__(self, weights: Mapping[str, int]) -> None:
        self._weights = weights
        self._automaton = ahocorasick.Automaton()
        for term in weights:
            self._automaton.add_word(
                normalised := _normalise_text(term), (term, len(normalised))
            )
        self._automaton.make_automaton()

    def __call__(self, urls: list[bytes]) -> pa.Array:
        terms_per_url = [self._terms(url.decode(errors="replace")) for url in urls]
        rows = [
            (terms, sum(self._weights[term] for term in terms))
            for terms in terms_per_url
        ]
        return pa.array(
            rows, pa.struct({"terms": pa.list_(pa.string()), "weight": pa.int64()})
        )

    def _terms(self, url: str) -> list[str]:
        text = f"-{_normalise_text(url)}-"
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        whole_word_terms = {
            term
            for end_index, (term, length) in matches
            if not text[end_index - length].isalpha()
            and not text[end_index + 1].isalpha()
        }
        return sorted(whole_word_terms)
