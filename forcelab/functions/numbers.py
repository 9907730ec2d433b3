"""Parsing of raw force cells and of typed design-file cells."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A force cell is numeric when it is sign, digits with at most one decimal
# point, and an optional exponent, all in ASCII.
FORCE_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


_LARGEST_DOUBLE = 1.7976931348623157e308


def parse_force(cell: Column) -> Column:
    """DOUBLE value of a raw force cell, or NULL when it is not a finite number.

    Leading and trailing spaces are ignored. ``#VALUE!``, ``1,234.5``,
    ``12.5 kN``, ``inf``, ``NaN``, ``1e400`` and non-ASCII digits give NULL.
    """
    text = F.trim(cell)
    value = F.when(text.rlike(FORCE_NUMBER), text.try_cast("double"))
    # Digits-only text cannot be NaN; an overflowing exponent gives infinity.
    return F.when(F.abs(value) <= F.lit(_LARGEST_DOUBLE), value)


def is_bad_cell(cell: Column, value: Column) -> Column:
    """True when a cell holds text (blank included) that did not parse."""
    return cell.isNotNull() & value.isNull()


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII digit, from the digit property."""
    source, target = [], []
    for code in range(0x80, 0x110000):
        char = chr(code)
        if unicodedata.category(char) == "Nd":
            source.append(char)
            target.append(str(unicodedata.digit(char)))
    return "".join(source), "".join(target)


_NON_ASCII_DIGITS, _ASCII_DIGITS = _decimal_digit_tables()


def ascii_digits(text: Column) -> Column:
    """Replace decimal digits of any script by the ASCII digit of equal value."""
    return F.translate(text, _NON_ASCII_DIGITS, _ASCII_DIGITS)


# Whitespace removed by stripping a design-file token or line.
STRIP_CHARS = r"[\s\x1c-\x1f\x85\xa0]"


def strip_text(text: Column) -> Column:
    """Remove leading and trailing white space, tabs and separators included."""
    return F.regexp_replace(text, rf"^{STRIP_CHARS}+|{STRIP_CHARS}+$", "")


_DIGITS = r"\p{Nd}(?:_?\p{Nd})*"
INT_TEXT = rf"^[+-]?{_DIGITS}$"
FLOAT_TEXT = rf"^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?|(?i:nan|inf|infinity))$"


def typed_cell(raw: Column) -> Column:
    """Type a design-file cell as int, float or text, after stripping it.

    Returns ``STRUCT<kind, int_value, float_value, text_value>``. Integer text
    is a sign and digits with single underscores between digits; float text is
    decimal or exponent notation, ``nan`` or ``inf``; anything else is text.
    """
    text = strip_text(raw)
    plain = ascii_digits(F.regexp_replace(text, "_", ""))
    special = F.lower(F.regexp_replace(plain, r"^[+-]", ""))
    negative = plain.startswith("-")
    float_value = (
        F.when(special == "nan", F.lit(float("nan")))
        .when(special.isin("inf", "infinity"), F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(plain.try_cast("double"))
    )
    is_int = text.rlike(INT_TEXT)
    is_float = ~is_int & text.rlike(FLOAT_TEXT)
    kind = F.when(is_int, "int").when(is_float, "float").otherwise("text")
    return F.struct(
        kind.alias("kind"),
        F.when(is_int, plain.try_cast("bigint")).alias("int_value"),
        F.when(is_float, float_value).alias("float_value"),
        F.when(~is_int & ~is_float, text).alias("text_value"),
    )
