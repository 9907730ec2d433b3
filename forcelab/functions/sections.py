"""Column section sizes read from section names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forcelab.functions.numbers import ascii_digits

DEFAULT_WIDTH = 500.0


def section_dims(section: Column) -> Column:
    """``STRUCT<b, h, digit_runs>`` from the digit runs of a section name.

    ``b`` is the first run (500 when there is none) and ``h`` the second
    (``b`` when there is none). Any decimal digits count, so ``C30-400x600``
    gives 30 x 400 and ``0.5x0.6`` gives 0 x 5; the run count exposes them.
    """
    runs = F.coalesce(F.regexp_extract_all(ascii_digits(section), F.lit(r"\p{Nd}+"), 0), F.array().cast("array<string>"))
    b = F.coalesce(F.get(runs, 0).try_cast("double"), F.lit(DEFAULT_WIDTH))
    h = F.coalesce(F.get(runs, 1).try_cast("double"), b)
    return F.struct(b.alias("b"), h.alias("h"), F.size(runs).cast("int").alias("digit_runs"))


def length_mm(length: Column) -> Column:
    """Length in millimetres from a length in metres."""
    return length * F.lit(1000.0)
