"""Forces of factored load combinations from those of the analysed load cases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forcelab.schema import FORCES


def combine_load_cases(records: DataFrame, combinations: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Range ``lo`` to ``hi`` of each force per element, station and combination.

    ``records``: force records with numbers and ``station``; repeated ones
    don't matter. ``combinations`` gives each combination's factor per load
    case; case names match whatever their letters' case. A case with several
    records at a station, such as the steps of an envelope, adds its smallest
    and its largest product. A force is left out where a case of the combination has no value.

    All products of a combination are reduced in one hash aggregate, partly before the shuffle.
    """
    factors = {name: {} for name in combinations}
    for name, cases in combinations.items():
        for case, factor in cases.items():
            factors[name][case.lower()] = factors[name].get(case.lower(), 0.0) + factor
    uses = F.array(*(F.struct(F.lit(name).alias("combination"), F.lit(case).alias("case"), F.lit(slot).alias("slot"), F.lit(float(factor)).alias("factor"),
                              F.lit(len(cases)).alias("n_cases")) for name, cases in factors.items() for slot, (case, factor) in enumerate(cases.items())))
    case = F.lower("output_case")
    named = records.filter(F.col("unique_name").isNotNull() & F.col("station").isNotNull() & case.isin(sorted({c for cases in factors.values() for c in cases})))
    used = named.select("model_id", "unique_name", "station", *FORCES, case.alias("own"), F.inline(uses)).filter("own = case")

    slots = range(max(map(len, factors.values()), default=0))
    share = {f: F.col("factor") * F.col(f) for f in FORCES}
    ends = {(f, slot, end): end(F.when(F.col("slot") == slot, share[f])).alias(f"{f}_{slot}_{end.__name__}") for f in FORCES for slot in slots for end in (F.min, F.max)}
    reduced = used.groupBy("model_id", "unique_name", "station", "combination", "n_cases").agg(*ends.values())

    def total(force: str, end) -> F.Column:
        # Null where a case of the combination is missing.
        return sum((F.when(F.col("n_cases") > slot, F.col(f"{force}_{slot}_{end.__name__}")).otherwise(0.0) for slot in slots), F.lit(0.0))

    forces = F.array(*(F.struct(F.lit(f).alias("force"), total(f, F.min).alias("lo"), total(f, F.max).alias("hi")) for f in FORCES))
    return reduced.select("model_id", "unique_name", "station", "combination", F.inline(forces)).filter("lo is not null")
