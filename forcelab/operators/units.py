"""Converting model results to common units, so that models can be compared.

Each workbook declares its force, length and temperature units as text
(``kN, m, C``); forces and lengths stay in those units everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forcelab.functions.numbers import strip_text
from forcelab.schema import METRICS

# Kilonewtons per unit of force.
FORCE_TO_KN = {"N": 0.001, "kN": 1.0, "MN": 1000.0, "kgf": 0.00980665, "tonf": 9.80665, "lb": 0.0044482216152605,
               "kip": 4.4482216152605}
# Metres per unit of length.
LENGTH_TO_M = {"mm": 0.001, "cm": 0.01, "m": 1.0, "in": 0.0254, "ft": 0.3048}

# Millimetres per unit of length.
MM_PER_UNIT = {"mm": 1.0, "cm": 10.0, "m": 1000.0, "in": 25.4, "ft": 304.8}


def unit_factors(workbooks: DataFrame) -> DataFrame:
    """Per model: its units and the factors to kN (forces) and kN·m (moments).

    Factors are NULL for a unit that is missing or not known.
    """
    parts = F.split(F.coalesce(F.col("units"), F.lit("")), r"\s*,\s*", -1)
    force_unit, length_unit = F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))
    force_map = F.create_map(*(x for k, v in FORCE_TO_KN.items() for x in (F.lit(k), F.lit(v))))
    length_map = F.create_map(*(x for k, v in LENGTH_TO_M.items() for x in (F.lit(k), F.lit(v))))
    to_kn = force_map[force_unit]
    return workbooks.select(
        "model_id", "units", force_unit.alias("force_unit"), length_unit.alias("length_unit"),
        to_kn.alias("to_kn"), (to_kn * length_map[length_unit]).alias("to_kn_m"), length_map[length_unit].alias("to_m"),
    )


def envelope_in_si(envelope: DataFrame, factors: DataFrame, keys: list[str]) -> DataFrame:
    """Envelope values in kN (axial force and shears) and kN·m (torsion and moments).

    ``factors`` comes from ``unit_factors``. Values of a model with unknown
    units become NULL rather than being mixed unconverted.
    """
    moment = {"t", "m2", "m3"}
    joined = envelope.join(factors.select("model_id", "units", "to_kn", "to_kn_m"), "model_id", "left")
    return joined.select(
        *keys, "units",
        *((F.col(m.name) * F.col("to_kn_m" if m.force in moment else "to_kn")).alias(m.name) for m in METRICS),
    )


def lengths_in_mm(elements: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Element lengths in millimetres, from the length unit that each model's workbook declares.

    ``length_unit`` is NULL, and the length taken as metres, where the
    workbook is missing or declares no known unit.
    """
    declared = F.lower(strip_text(F.get(F.split("units", ",", -1), 1)))
    per_unit = F.create_map(*(F.lit(x) for pair in MM_PER_UNIT.items() for x in pair))
    units = workbooks.select("model_id", F.when(declared.isin(list(MM_PER_UNIT)), declared).alias("length_unit")).distinct()
    return elements.join(units, "model_id", "left").select(
        "model_id", "group_name", "unique_name", "length", "length_unit",
        (F.col("length") * F.coalesce(per_unit[F.col("length_unit")], F.lit(MM_PER_UNIT["m"]))).alias("lu_mm"))
