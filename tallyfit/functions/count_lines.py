"""Format and parse count file lines: a key and an unquoted count, separated by a tab."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_like,
    substring_index,
    to_json,
    when,
)

# Match a JSON string that decodes to valid Unicode, so surrogates must be paired. The possessive
# quantifiers keep Java's regex engine from recursing once per character on long keys.
_PLAIN = r'[^"\\\x00-\x1f]++'
_SHORT_ESCAPE = r'\\["\\/bfnrt]'
_UNICODE_ESCAPE = r"\\u(?![dD][89a-fA-F])\p{XDigit}{4}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_JSON_KEY = f'"(?:{_PLAIN}|{_SHORT_ESCAPE}|{_UNICODE_ESCAPE}|{_SURROGATE_PAIR})*+"'
_BARE_KEY = r"[^\t]*+"
_COUNT = "[0-9]{1,15}"


def format_line(
    key: Column | str, count: Column | str, *, quoted: bool = True
) -> Column:
    """Format a count file line. A quoted key is JSON-encoded and may contain any text."""
    if quoted:
        key = btrim(to_json(array(key)), lit("[]"))
    return concat_ws("\t", key, count)


def is_valid_line(line: Column | str, *, quoted: bool = True) -> Column:
    """Check that a line is exactly one key, one tab and one count. Returns null for null input."""
    return regexp_like(
        line, lit(rf"\A{_JSON_KEY if quoted else _BARE_KEY}\t{_COUNT}\z")
    )


def parse_key(line: Column | str, *, quoted: bool = True) -> Column:
    """Extract and decode the key from a valid line."""
    field = substring_index(line, "\t", 1)
    if not quoted:
        return field
    unescaped = get(from_json(concat(lit("["), field, lit("]")), "array<string>"), 0)
    return when(field.contains("\\"), unescaped).otherwise(btrim(field, lit('"')))


def parse_count(line: Column | str) -> Column:
    """Extract the count from a valid line."""
    return substring_index(line, "\t", -1).try_cast("bigint")
