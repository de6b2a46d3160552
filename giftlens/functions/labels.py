"""Display labels of the headline figures (e.g. £3.05M, £478K, 3,431).

Rounding is half to even, as in Python's string formatting; a negative value
keeps its minus sign after the pound sign.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def money_millions(value: Column) -> Column:
    """'£' + value / 1,000,000 with two decimals + 'M'."""
    scaled = (value.cast(DecimalType(30, 4)) / F.lit(Decimal("1000000"))).cast(DecimalType(38, 10))
    return F.concat(F.lit("£"), F.call_function("format_number", scaled, F.lit("0.00")), F.lit("M"))


def money_thousands(value: Column) -> Column:
    """'£' + value / 1000 with no decimals + 'K'."""
    scaled = (value.cast(DecimalType(30, 4)) / F.lit(Decimal("1000"))).cast(DecimalType(38, 10))
    return F.concat(F.lit("£"), F.call_function("format_number", scaled, F.lit("0")), F.lit("K"))


def count_label(value: Column) -> Column:
    """A count with comma thousands separators."""
    return F.call_function("format_number", value, F.lit("#,##0"))
