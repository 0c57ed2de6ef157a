"""Column expressions for extracting words and initials and handling whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    substring,
    transform,
)

# A word is a maximal run of ASCII letters. ALLOWED_INITIALS lists the initials counted by default.
WORD_PATTERN = "[a-zA-Z]+"
ALLOWED_INITIALS = "acfghjmsu"

# Unicode whitespace and the four ASCII separators, in code point order. Matches str.strip.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def extract_words(text: Column | str) -> Column:
    """Extract the words of a text in order, preserving case.

    Normalize case only after extraction: some non-ASCII letters, such as the Kelvin sign,
    lowercase to ASCII and would merge two words into one.
    """
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def extract_vocabulary(text: Column | str) -> Column:
    """Return the distinct lowercased words of a text."""
    return array_distinct(transform(extract_words(text), lower))


def extract_initial(word: Column | str) -> Column:
    """Return the lowercased first letter of a word."""
    return lower(substring(word, 1, 1))


def extract_initials(text: Column | str) -> Column:
    """Concatenate the lowercased initials of all words in a text."""
    return lower(
        array_join(regexp_extract_all(text, lit("([a-zA-Z])[a-zA-Z]*"), 1), "")
    )


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether a text is null, empty or whitespace-only."""
    return ltrim(coalesce(text, lit("")), lit(WHITE_SPACE)) == ""
