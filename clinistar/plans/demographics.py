"""Most common conditions, procedures and diagnoses per demographic value.

For a chosen patient column (age, gender, city, state, race or ethnicity),
each group lists the three event types with the most distinct events among
its patients, as JSON array text. Optional filters pick a cohort (patients
having a given condition type) and a date range.

The date range applies to the rows of the left join of each patient to its
conditions, procedures and diagnostics: a joined row is kept when the first
non-NULL of (onset, performed, effective) date lies in the range. Building
that product would multiply a busy patient's events; instead each event's
survival is decided from per-patient counts of in-range, undated and total
rows on the other two sides (an empty side is padded with one undated row):

===========  ========================  ==================  ===========
event        in range                  undated             out of range
===========  ========================  ==================  ===========
condition    Tp*Td                     Ip*Td + Np*Id       0
procedure    (Ic + Nc)*Td              Ic*Td + Nc*Id       Ic*Td
diagnostic   Ic*Tp + Nc*Ip + Nc*Np     Ic*Tp + Nc*Ip       Ic*Tp + Nc*Ip
===========  ========================  ==================  ===========

An event survives when its number of joined rows is positive. Without a date
range every row counts as in range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.operators.skew import HOT_SHARE, hot_keys, salted_join
from clinistar.operators.topk import top_k_json
from clinistar.session import materialize

DEMOGRAPHIC_COLUMNS = ("age", "gender", "city", "state", "race", "ethnicity")
INVALID_COLUMN = "Invalid demographic column"
OUTPUT_SCHEMA = ("demographic string, common_conditions string, "
                 "common_procedures string, common_diagnoses string")

# Side name -> (output column, id column, date column).
SIDES = {
    "c": ("common_conditions", "condition_id", "onset_date"),
    "p": ("common_procedures", "procedure_id", "date_performed"),
    "d": ("common_diagnoses", "diagnostic_id", "date_effective"),
}


def _bound(value) -> F.Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def _side_stats(fact: DataFrame, side: str, date_col: str, in_range) -> DataFrame:
    """Per patient: in-range (I), undated (N) and total (T) rows of one side."""
    d = F.col(date_col)
    return (fact.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(F.count_if(in_range(d)).alias(f"I{side}"),
                 F.count_if(d.isNull()).alias(f"N{side}"),
                 F.count("*").alias(f"T{side}")))


def _surviving(members: DataFrame, facts: dict[str, DataFrame], in_range, padded: dict[str, bool]) -> tuple[DataFrame, dict]:
    """Per patient, the counts that decide which events a date range leaves, and the rules
    for each side's events (see the module's table); computed once and saved."""
    # An empty side counts as one undated row, if it is ``padded``.
    stats = members.select("patient_id").distinct()
    for side, (_, _, date_col) in SIDES.items():
        stats = stats.join(_side_stats(facts[side], side, date_col, in_range), "patient_id", "left")
    for side, pad in padded.items():
        empty = F.coalesce(F.col(f"T{side}"), F.lit(0)) == 0
        for x, n in (("I", 0), ("N", int(pad)), ("T", int(pad))):
            stats = stats.withColumn(f"{x}{side}", F.when(empty, F.lit(n)).otherwise(F.col(f"{x}{side}")))

    # Only whether a number of joined rows is positive matters: products and sums
    # of counts become "and" and "or" of their signs, which can't overflow.
    I, N, T = ({s: F.col(f"{x}{s}") > 0 for s in SIDES} for x in "INT")
    has_rows = (I["c"] & T["p"] & T["d"]) | (N["c"] & I["p"] & T["d"]) | (N["c"] & N["p"] & I["d"])
    survive = {
        "c": {"in": T["p"] & T["d"], "none": (I["p"] & T["d"]) | (N["p"] & I["d"]), "out": F.lit(False)},
        "p": {"in": (I["c"] | N["c"]) & T["d"], "none": (I["c"] & T["d"]) | (N["c"] & I["d"]), "out": I["c"] & T["d"]},
        "d": {"in": (I["c"] & T["p"]) | (N["c"] & I["p"]) | (N["c"] & N["p"]),
              "none": (I["c"] & T["p"]) | (N["c"] & I["p"]), "out": (I["c"] & T["p"]) | (N["c"] & I["p"])},
    }
    stat_cols = [f"{x}{s}" for s in SIDES for x in "INT"]
    return materialize(stats.select("patient_id", *stat_cols, has_rows.alias("has_rows"))), survive


def top_by_demographic(spark: SparkSession, patients: DataFrame, conditions: DataFrame,
                       procedures: DataFrame, diagnostics: DataFrame, demographic_column: str,
                       start_date=None, end_date=None, condition_filter: str | None = None,
                       k: int = 3, hot_share: float = HOT_SHARE) -> DataFrame:
    """Top ``k`` condition, procedure and diagnostic types per demographic value.

    Returns ``demographic, common_conditions, common_procedures,
    common_diagnoses``; an unknown column gives one row naming the error.
    The date range needs both bounds (each a midnight), else it is ignored.
    """
    if demographic_column not in DEMOGRAPHIC_COLUMNS:
        return spark.createDataFrame([(INVALID_COLUMN, None, None, None)], OUTPUT_SCHEMA)

    dated = start_date is not None and end_date is not None
    lo, hi = (_bound(start_date), _bound(end_date)) if dated else (None, None)

    def in_range(c):
        return c.between(lo, hi) if dated else F.lit(True)

    members = (patients.where(F.col("patient_id").isNotNull())
               .select("patient_id", F.col(demographic_column).cast("string").alias("demographic"))
               .distinct())
    facts = {"c": conditions, "p": procedures, "d": diagnostics}
    if condition_filter is not None:
        facts["c"] = conditions.where(F.col("type") == F.lit(condition_filter))

    # Without dates every event of a member counts, so the facts are joined as they are.
    # With them, patients holding a large share of the events are spread over tasks.
    survive, hot = None, []
    if dated:
        # Patients without the condition that picks the cohort have no joined rows at all.
        stats, survive = _surviving(members, facts, in_range, {"c": condition_filter is None, "p": True, "d": True})
        hot = hot_keys(stats.withColumn("n", F.col("Tc") + F.col("Tp") + F.col("Td")), "patient_id", "n", hot_share)
        members = members.join(stats.where("has_rows"), "patient_id")
    elif condition_filter is not None:
        members = members.join(facts["c"].select("patient_id"), "patient_id", "left_semi")

    # Groups present: all values, or those with a kept row.
    everyone = patients.select(F.col(demographic_column).cast("string").alias("demographic"))
    groups = (members.select("demographic") if dated or condition_filter is not None else everyone).distinct()

    result = groups
    for side, (out, key, date_col) in SIDES.items():
        d = F.col(date_col)
        klass = F.when(d.isNull(), "none").when(in_range(d), "in").otherwise("out")
        events = (facts[side]
                  .where(F.col("patient_id").isNotNull() & F.col(key).isNotNull() & F.col("type").isNotNull())
                  .select("patient_id", "type", F.col(key).alias("event_id"), klass.alias("klass")))
        joined = salted_join(events, members, "patient_id", hot, "event_id")
        if survive:
            rule = survive[side]
            joined = joined.where(F.when(F.col("klass") == "in", rule["in"]).when(F.col("klass") == "none", rule["none"])
                                  .otherwise(rule["out"]))
        # Events meet again by their own id, so adaptive execution may split any busy patient's join.
        counts = (joined.select("demographic", "type", "event_id").distinct()
                  .groupBy("demographic", "type").agg(F.count("*").alias("n")))
        top = top_k_json(counts, "demographic", "type", "n", k, alias=out).withColumnRenamed("demographic", "_group")
        result = (result.join(top, F.col("demographic").eqNullSafe(F.col("_group")), "left")
                  .drop("_group"))
    return result.select("demographic", *[F.coalesce(F.col(out), F.lit("[]")).alias(out)
                                          for out, _, _ in SIDES.values()])
