"""Events and patients for research: no identities, but joins and time spans intact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.functions.pseudonyms import Pseudonyms

# When an event of each fact table took place; its id is the table's first column.
EVENT_DATES = {
    "encounter_fact": "start_date", "condition_fact": "onset_date", "immunization_fact": "vaccine_date",
    "observation_fact": "date_effective", "procedure_fact": "date_performed", "diagnostic_fact": "date_effective",
}
# Columns that tell who a patient is, alone or together.
IDENTIFYING = ("patient_id", "file_name", "dob", "postal_code", "coords")


def research_events(facts: dict[str, DataFrame], names: Pseudonyms) -> DataFrame:
    """``table_name, event_key, patient_key, type, event_date, value`` of every fact row.

    All dates of a patient move back by the same 1 to 365 days, so the time between
    two events stays. Keys and shifts are computed where the rows are read.
    """
    patient = F.col("patient_id")
    shift = names.number("days", patient, 1, 365)
    return reduce(DataFrame.unionByName, [df.select(
        F.lit(table).alias("table_name"), names.key("event", F.col(df.columns[0])).alias("event_key"),
        names.key("patient", patient).alias("patient_key"), "type",
        F.timestamp_add("DAY", -shift, F.col(EVENT_DATES[table]).cast("timestamp_ntz")).alias("event_date"),
        (F.col("value") if table == "observation_fact" else F.lit(None)).cast("double").alias("value"))
        for table, df in facts.items()])


def research_patients(patients: DataFrame, names: Pseudonyms) -> DataFrame:
    """Patients under their ``patient_key``, without :data:`IDENTIFYING` columns."""
    return patients.select(names.key("patient", F.col("patient_id")).alias("patient_key"),
                           *[c for c in patients.columns if c not in IDENTIFYING])
