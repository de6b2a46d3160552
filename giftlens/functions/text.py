"""Text conforming for CRM free-text columns.

The exports carry the same value in several spellings: other case, leading or
trailing spaces, a no-break space inside, runs of spaces, and one place name
stored both precomposed and decomposed. ``clean_text`` brings them to one form.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters with the Unicode White_Space property, as a regex class that
# both Java (Spark) and RE2 (DuckDB) accept.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def _nfc_value(value):
    if value is None or value.isascii():
        return value
    return unicodedata.normalize("NFC", value)


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normal form. ASCII text is returned as it is."""
    return values.map(_nfc_value)


def clean_text(col: Column | str) -> Column:
    """NFC; every white space to a plain space; runs collapsed; ends trimmed;
    empty to NULL. Applying it twice gives the same result as once."""
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.regexp_replace(nfc(c), WHITE_SPACE_CLASS + "+", " ")
    trimmed = F.trim(spaced)
    return F.when(trimmed != F.lit(""), trimmed)


def sql_clean(column: str) -> str:
    """DuckDB spelling of ``clean_text``."""
    return f"nullif(trim(regexp_replace(nfc_normalize({column}), '{WHITE_SPACE_CLASS}+', ' ', 'g')), '')"


def clean_text_jvm(col: Column | str) -> Column:
    """``clean_text`` without the NFC step, for matching keys where only
    white space and case differ. Runs wholly inside the JVM."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(F.regexp_replace(c, WHITE_SPACE_CLASS + "+", " "))
    return F.when(trimmed != F.lit(""), trimmed)


def match_key(col: Column | str) -> Column:
    """Case-folded cleaned text, used to compare names ignoring case."""
    return F.lower(clean_text(col))


# Canonical spellings of the supporter type and acquisition channel codes.
DONOR_TYPES = ["Individual", "Corporate", "Trust/Foundation"]
ACQUISITION_CHANNELS = ["Online", "Direct Mail", "Event", "Referral", "Legacy"]


def canonical_choice(cleaned: Column, choices: list[str]) -> Column:
    """Map cleaned text onto one of ``choices`` ignoring case and spaces around
    '/', taking the canonical spelling; anything else becomes NULL."""
    key = F.lower(F.regexp_replace(cleaned, " ?/ ?", "/"))
    out = None
    for choice in choices:
        cond = key == F.lit(choice.lower())
        out = F.when(cond, F.lit(choice)) if out is None else out.when(cond, F.lit(choice))
    return out
