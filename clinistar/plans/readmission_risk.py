"""How likely a patient returns within 30 days of a visit, learnt from earlier visits."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinistar.plans.readmissions import PERIOD, followed_ends, micros
from clinistar.session import materialize

DAY = PERIOD // 30
# Earlier visits that a risk looks at: in the last days, and in the last 30-day periods before the visit's.
DAYS, PERIODS = (7, 30), (3, 12, 1_000)
# Counts go up in steps of doubling, so the visits to learn from fall into few groups.
LARGEST = 10
FEATURES = [f"last_{d}_days" for d in DAYS] + [f"last_{p}_periods" for p in PERIODS]


def _step(count: F.Column) -> F.Column:
    """0 for none, then 1 more for each doubling of ``count``."""
    return F.least(F.floor(F.log2(F.greatest(count, F.lit(0)) * 2 + 1)), F.lit(LARGEST)).cast("double")


def visit_history(encounters: DataFrame) -> DataFrame:
    """``encounter_id, patient_id, at, begun`` (end and start in microseconds) of each finished visit,
    once, with how many encounters its patient had begun before that end (:data:`FEATURES`, in steps).

    Nothing dated at or after the end counts. Days are counted within a patient's 30-day
    periods and longer spans from one row for each period, so no task holds all visits of a patient.
    """
    period = lambda at: F.floor(at / F.lit(PERIOD))
    began = (encounters.where("patient_id IS NOT NULL AND start_date IS NOT NULL")
             .select("patient_id", "encounter_id", micros("start_date").alias("at")).distinct())
    visits = (encounters.where("status = 'finished' AND end_date IS NOT NULL")
              .groupBy("encounter_id", "patient_id", micros("end_date").alias("at")).agg(F.min(micros("start_date")).alias("begun")))
    # A start also stands in the period after its own, where it lies within 30 days of an end.
    starts = began.select("patient_id", "at", F.lit(1).alias("n"), F.lit(None).cast("string").alias("encounter_id"),
                          F.lit(None).cast("long").alias("begun"),
                          F.explode(F.array(period(F.col("at")), period(F.col("at")) + 1)).alias("period"))
    ends = visits.where("patient_id IS NOT NULL").select("patient_id", "at", F.lit(0).alias("n"), "encounter_id", "begun",
                                                         period(F.col("at")).alias("period"))
    order = Window.partitionBy("patient_id", "period").orderBy("at")
    recent = starts.unionByName(ends)
    for days, name in zip(DAYS, FEATURES):
        recent = recent.withColumn(name, F.sum("n").over(order.rangeBetween(-days * DAY, -1)))
    # An end's period may have no start, so ends make (empty) periods too.
    monthly = (began.select("patient_id", period(F.col("at")).alias("period"), F.lit(1).alias("n"))
               .unionByName(ends.select("patient_id", "period", "n")).groupBy("patient_id", "period").agg(F.sum("n").alias("n")))
    before = Window.partitionBy("patient_id").orderBy("period")
    for periods, name in zip(PERIODS, FEATURES[len(DAYS):]):
        monthly = monthly.withColumn(name, F.sum("n").over(before.rangeBetween(-periods, -1)))
    known = recent.where("encounter_id IS NOT NULL").drop("n").join(monthly.drop("n"), ["patient_id", "period"])
    return (known.unionByName(visits.where("patient_id IS NULL"), allowMissingColumns=True)
            .select("encounter_id", "patient_id", "at", "begun", *(_step(F.coalesce(c, F.lit(0))).alias(c) for c in FEATURES)))


def _learn(past: DataFrame) -> LogisticRegressionModel | float:
    """A model of ``returned``, or its share (towards a half) where there is only one answer."""
    # Visits alike in all that the model sees are one row with a weight, so that the fit costs
    # the same however many visits there are; in one order, it gives the same model every time.
    alike = materialize(past.groupBy("features", "returned").agg(F.count("*").cast("double").alias("weight")).coalesce(1)
                        .orderBy("returned", F.col("features").cast("string")))
    totals = {r.returned: r.n for r in alike.groupBy("returned").agg(F.sum("weight").alias("n")).collect()}
    if len(totals) < 2:
        return (totals.get(1.0, 0) + 1) / (sum(totals.values()) + 2)
    rows = alike.withColumn("features", array_to_vector("features")).coalesce(1)
    return LogisticRegression(labelCol="returned", weightCol="weight", regParam=1e-3, maxIter=100).fit(rows)


def readmission_risk(encounters: DataFrame, start: str, end: str) -> DataFrame:
    """``encounter_id, risk, returned`` for finished visits that ended from ``start`` to before ``end``.

    ``returned`` is whether another encounter followed within 30 days; ``risk`` estimates its
    probability from the patient's earlier encounters. It is learnt from all finished visits
    begun, ended and watched for 30 days before ``start``. Of an encounter stored with several
    ends in that time, the first tells the risk, and any of them may be followed.
    """
    followed = followed_ends(encounters).select("encounter_id", "patient_id", "at", F.lit(1.0).alias("returned")).distinct()
    unknown = F.col("patient_id").isNull().cast("double")
    visits = materialize(visit_history(encounters).join(followed, ["encounter_id", "patient_id", "at"], "left").select(
        "encounter_id", "at", "begun", F.coalesce("returned", F.lit(0.0)).alias("returned"), F.array(*FEATURES, unknown).alias("features")))
    since, until = micros(F.lit(start)), micros(F.lit(end))
    model = _learn(visits.where((F.col("at") + PERIOD < since) & (F.coalesce("begun", "at") < since)))
    each = (visits.where((F.col("at") >= since) & (F.col("at") < until)).groupBy("encounter_id")
            .agg(F.min_by("features", F.struct("at", "features")).alias("features"), (F.max("returned") > 0).alias("returned")))
    if isinstance(model, float):
        return each.select("encounter_id", F.lit(model).alias("risk"), "returned")
    # From its coefficients: the model itself holds the session, which can't always be sent to tasks.
    log_odds = sum((F.col("features")[i] * c for i, c in enumerate(model.coefficients.tolist())), F.lit(model.intercept))
    return each.select("encounter_id", (1 / (1 + F.exp(-log_odds))).alias("risk"), "returned")
