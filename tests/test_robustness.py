"""Odd layouts, sizes and settings that jobs must take in their stride."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clinistar.functions.json import DATE_PATTERN, TIMESTAMP_PATTERN
from clinistar.jobs import governance, landing, star, streaming
from clinistar.jobs.common import warehouse_for
from clinistar.plans.demographics import top_by_demographic
from clinistar.plans.forecast import forecast_volumes
from clinistar.plans.governance import audit_history
from clinistar.plans.star import STAR_TABLES


@pytest.mark.parametrize("job,table", [(streaming.stream_ingest_landed_bundles, "landed_files"),
                                       (streaming.stream_load_encounters, "raw_bundles")])
def test_streams_read_a_table_stored_as_a_folder(spark, data_root, scratch_dir, job, table):
    source, parts = f"{data_root}/sf0.001", f"{scratch_dir}/tables"
    os.mkdir(parts)  # the source folder may be read-only; its copy isn't
    for name in os.listdir(source):
        if name != f"{table}.parquet":
            os.symlink(f"{source}/{name}", f"{parts}/{name}")
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{parts}/{table}.parquet")
    def rows(folder):
        found = job(spark, folder)
        return sorted(map(str, found.select(*(c for c in found.columns if c != "entry")).collect()))
    found = rows(parts)
    assert found and found == rows(source)


def test_list_of_files_reads_no_content(spark, data_root):
    plan = landing.list_landed_files(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan


def test_busy_patient_does_not_overflow(spark):
    # One made-up patient with 2.2 million rows in each fact.
    day = F.lit("2020-05-01").cast("timestamp_ntz")
    def fact(key, date):
        return spark.range(2_200_000).select((F.col("id") % 50).cast("string").alias(key), F.lit("p").alias("patient_id"),
                                             F.lit("x").alias("type"), day.alias(date))
    patients = spark.createDataFrame([("p", "f")], "patient_id string, gender string")
    rows = top_by_demographic(spark, patients, fact("condition_id", "onset_date"), fact("procedure_id", "date_performed"),
                              fact("diagnostic_id", "date_effective"), "gender", "2020-01-01", "2021-01-01").collect()
    assert [r.common_conditions for r in rows] == ['["x"]']


def test_forecast_uses_all_history_and_ignores_later_dates(spark):
    months = [dt.datetime(2010 + m // 12, m % 12 + 1, 3) for m in range(120)]
    rows = [("a", t) for m, t in enumerate(months) for _ in range(1 + m // 12)]
    def forecast(rows):
        df = spark.createDataFrame(rows, "type string, start_date timestamp_ntz")
        return {r.month: r.forecast_encounters for r in forecast_volumes(df, 3, "2020-01-01").collect()}
    base = forecast(rows)
    assert sorted(base) == ["2020-01", "2020-02", "2020-03"]
    assert forecast(rows + [("a", dt.datetime(2090, 1, 1))]) == base
    assert forecast([r for r in rows if r[1].year > 2013]) != base


def test_forecast_beats_last_years_values_on_a_held_out_year(spark):
    # Made-up steady growth with a busy December.
    rows = [("a", dt.datetime(2010 + m // 12, m % 12 + 1, 3)) for m in range(120) for _ in range(10 + m + 20 * (m % 12 == 11))]
    known = spark.createDataFrame([r for r in rows if r[1].year < 2019], "type string, start_date timestamp_ntz")
    count = lambda year, month: sum(t.year == year and t.month == month for _, t in rows)
    forecast = {r.month: r.forecast_encounters for r in forecast_volumes(known, 12, "2019-01-01").collect()}
    error = sum(abs(forecast[f"2019-{m:02d}"] - count(2019, m)) for m in range(1, 13))
    assert error < sum(abs(count(2018, m) - count(2019, m)) for m in range(1, 13)) / 2


def test_dates_end_with_the_text(spark):
    got = spark.createDataFrame([("2020-01-01",), ("2020-01-01\n",)], "s string").select(
        F.col("s").rlike(DATE_PATTERN), F.col("s").rlike(TIMESTAMP_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_audit_log_shows_appended_rows_and_trims_all_space(spark, data_root):
    log = spark.createDataFrame([("dim", "\tPatient\n"), ("dim", "other")], "object_schema string, object_name string")
    assert audit_history(log, "dim", "patient").count() == 1
    tables = f"{data_root}/sf0.001"
    before = governance.audit_history(spark, tables, "fact", "encounter").count()
    star.audited_encounter_load(spark, tables)
    assert governance.audit_history(spark, tables, "fact", "encounter").count() == before + 1


def test_full_load_describes_every_column(spark, data_root):
    tables = f"{data_root}/sf0.001"
    star.load_star_schema(spark, tables)
    published = {t.name: warehouse_for(spark, tables).table(t.name).schema for t in STAR_TABLES}
    assert len(published) == 18
    assert [n for n, schema in published.items() if not any("comment" in f.metadata for f in schema)] == []
