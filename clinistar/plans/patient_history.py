"""Every version of a patient's demographics with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinistar.operators.entries import ENTRY_ORDER
from clinistar.plans.resources import patients
from clinistar.plans.star import SPECS, conformed_columns


def patient_history(entries: DataFrame, as_of=None) -> DataFrame:
    """The patient dimension's columns per version, ``valid_from``, ``valid_to`` and ``is_current``.

    ``entries`` are typed entries. A version starts at its file's time; of several at
    one time the last in entry order counts, as when the dimension is loaded. One that
    changes nothing is dropped, so the last version of each patient is current and
    equals the dimension's row.
    """
    columns = [c.name for c in SPECS["dim.patient"].columns]
    found = (patients(entries, as_of).where("patient_id IS NOT NULL")
             .select(*conformed_columns(SPECS["dim.patient"]), *ENTRY_ORDER))
    # Repeated loads of one file are combined before the shuffle.
    last = found.groupBy("patient_id", "stg_ts").agg(
        F.max_by(F.struct(*columns), F.struct(*ENTRY_ORDER)).alias("version"))
    in_time = Window.partitionBy("patient_id").orderBy("stg_ts")
    changed = (last.withColumn("previous", F.lag("version").over(in_time))
               .where(~F.col("version").eqNullSafe(F.col("previous"))))
    valid_to = F.lead("stg_ts").over(in_time)
    return (changed.withColumn("valid_to", valid_to)
            .select("version.*", F.col("stg_ts").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")))
