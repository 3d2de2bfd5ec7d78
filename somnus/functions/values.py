"""Numeric parsing of free-text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_REGEX = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def strip_ws(text: Column) -> Column:
    """Strip leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def to_number(text: Column) -> Column:
    """The trimmed text as DOUBLE if it is a plain decimal number, else null.

    Guards ``try_cast`` so texts such as ``1d``, ``nan`` or ``Infinity``
    never become numbers.
    """
    t = strip_ws(text)
    return F.when(t.rlike(NUMBER_REGEX), t.try_cast("double"))


def exact_decimal(value: Column) -> Column:
    """A double as a fixed-point decimal, so sums do not depend on the order
    of addition and equal inputs give bit-equal means; null beyond its range."""
    return value.try_cast("decimal(24,10)")
