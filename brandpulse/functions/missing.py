"""What counts as a missing value, in cells and in delivered tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings the spreadsheet reader treats as missing by default (exact, case-sensitive).
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Spreadsheet error values, also read as missing.
ERROR_VALUES = ["#DIV/0!", "#VALUE!", "#REF!", "#NAME?", "#NUM!", "#NULL!", "#N/A"]

_MISSING_TEXT = sorted(set(MISSING_TOKENS) | set(ERROR_VALUES))


def nan_to_null(c: Column) -> Column:
    """A double column with NaN turned into SQL NULL (NaN compares greater than any number)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def cell_kind(text: Column, number: Column) -> Column:
    """'number', 'missing' or 'text' for one decoded cell."""
    return (
        F.when(number.isNotNull() & ~F.isnan(number), F.lit("number"))
        .when(number.isNotNull(), F.lit("missing"))
        .when(text.isNull() | text.isin(*_MISSING_TEXT), F.lit("missing"))
        .otherwise(F.lit("text"))
    )


def classify_cells(cells):
    """Add ``kind``, ``value`` and ``clean_text`` to a cells table."""
    kind = cell_kind(F.col("text"), F.col("number"))
    return (
        cells.withColumn("kind", kind)
        .withColumn(
            "value", F.when(F.col("kind") == "number", F.col("number")).cast("double")
        )
        .withColumn("clean_text", F.when(F.col("kind") == "text", F.col("text")))
    )
