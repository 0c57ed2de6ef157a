"""Synthetic texts and tables for tests. The garbled texts are intentional."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tallyfit.llm.tables import SCHEMAS
from tallyfit.sources.tables import table_path
from tests.support import to_arrow_table, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One TWO three",
    "one two three four",
    "one  two\tthree\nfour five ",
    "12 345 6.7 -- !!",
    "nul\x00 and \x1c\x1f\x7f controls\x85here",
    "ÉCOLE école İstanbul \u212aelvin STRASSE straße ΟΔΟΣ",
    "e\u0301 J\u030c j\u030c T\u0344 \u0301lone",
    "no\u00a0break\u00a0 wide\u3000 \u2003 \u2028line",
    "漢字とかな 😀😀 \U0001d400 עברית हिन्दी",
    "it's IT'S we'll ''s x'' 're-'ve",
    "a <|endoftext|>b  <|endoftext|><|endoftext|> <|ENDOFTEXT|> <|startoftext|>",
    "la " * 300,
    "x" * 5000,
    "line\n\n\n  indented \n",
]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row identity fingerprint component_id smallest leaks score labels quality bin tokens range
    start length offset ids sequence_id content payload host path rule verdict words site terms
    draw windows place features n_words detections hash key _slice
""".split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni".split(),
    "bb": "sch ber lich ung ö ein ver zu".split(),
    "cc": "eau oi ç é ment ou que le".split(),
}


def lower_ascii(text):
    return (text or "").translate(_LOWER_ASCII)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    n_shingles = max(len(words) - width + 1, 1) if words else 0
    return [" ".join(words[start : start + width]) for start in range(n_shingles)]


def generate_words(seed, n_words, language="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words=120, language="aa"):
    words = generate_words(seed, n_words, language)
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_long_text():
    """Generate a text that exceeds a task's typical chunk size."""
    return " ".join([generate_text("long", 50_000)] * 8)


def generate_random_texts(n_texts):
    """Generate random strings from characters that tokenizers and word splitters disagree on."""
    rng = random.Random(0)
    fragments = [
        *"abAB  \n\t'sT1.<|éÉß×\u0301\u00a0\u2003\u3000\x1c\x85漢😀",
        "'ll",
        "<|endoftext|>",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(n_texts)
    ]


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b"])
    )


def create_documents_df(spark, rows):
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def write_corpus(folder, **tables):
    """Write all corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)
