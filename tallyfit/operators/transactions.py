"""Parsing and validation of raw transaction lines: an id, one tab, and space-delimited items.

The parsers take a DataFrame with a ``line`` column and preserve its other columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    replace,
    split,
    substring_index,
    when,
)

from tallyfit.functions.text import is_blank, strip

OK, BLANK, MALFORMED = "ok", "blank", "malformed"


def _tab_count() -> Column:
    return octet_length("line") - octet_length(replace("line", lit("\t")))


def _transaction_fields() -> dict[str, Column]:
    item_field = strip(substring_index("line", "\t", -1))
    return {"txn_id": substring_index("line", "\t", 1), "items": split(item_field, " ")}


def _rejection_fields() -> dict[str, Column]:
    reason = when(_tab_count() == 0, "no_tab").otherwise("many_tabs")
    return {"n_tabs": _tab_count(), "reason": reason}


def line_status() -> Column:
    """Classify a line as blank, ok or malformed. Tabs are counted before stripping whitespace."""
    return (
        when(is_blank("line"), BLANK).when(_tab_count() == 1, OK).otherwise(MALFORMED)
    )


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse the valid lines into ``txn_id`` and ``items``.

    Item order and duplicates are preserved, and two consecutive spaces produce an empty item.
    """
    return (
        lines.where(line_status() == OK).withColumns(_transaction_fields()).drop("line")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, with ``n_tabs`` and a rejection ``reason``."""
    return lines.where(line_status() == MALFORMED).withColumns(_rejection_fields())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and the columns of ``parse_transactions`` or ``rejected_lines``.

    Both are computed in a single pass. Columns that do not apply to a line are null.
    """
    fields_by_status = {
        OK: _transaction_fields(),
        MALFORMED: {"line": col("line"), **_rejection_fields()},
    }
    conditional_cols = {
        name: when(col("status") == status, value)
        for status, fields in fields_by_status.items()
        for name, value in fields.items()
    }
    return lines.withColumn("status", line_status()).withColumns(conditional_cols)


def audit_lines(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total rows and ``line_id`` duplicates for each ``status``."""
    n_rows = count("*")
    return lines.groupBy(*by, line_status().alias("status")).agg(
        n_rows.alias("n_rows"), (n_rows - count_distinct("line_id")).alias("n_resent")
    )


def deduplicate_lines(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Select distinct ``line_id``, ``line`` and ``keep_cols``; assumes an id's rows are identical."""
    return lines.select("line_id", "line", *keep_cols).distinct()


def drop_empty_items(baskets: DataFrame) -> DataFrame:
    """Remove the empty items produced by consecutive spaces."""
    return baskets.withColumn("items", array_remove("items", ""))


def as_item_sets(baskets: DataFrame) -> DataFrame:
    """Deduplicate each basket's items and drop empty ones, which may leave the basket empty."""
    return drop_empty_items(baskets).withColumn("items", array_distinct("items"))
