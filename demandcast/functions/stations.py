"""Station id cleaning.

Ids stay text: ``5871.10`` and ``5871.1`` are different stations. Only surrounding spaces and tabs
are removed, and text that spreadsheet and CSV tools write for a missing value means "no station".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.functions.times import strip_padding

# Texts that mean "missing" (the default NA tokens of the pandas CSV reader), compared exactly.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def clean_station_id(raw: Column) -> Column:
    """The station id the jobs use, or NULL when the raw text is missing, empty or a missing token."""
    text = strip_padding(raw)
    return F.when((text != "") & ~text.isin(*MISSING_TOKENS), text)


# Whole text is a decimal number: digits with at most one dot, and at least one digit.
DECIMAL_TEXT_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def is_decimal_text(col: Column) -> Column:
    return col.rlike(DECIMAL_TEXT_PATTERN)
