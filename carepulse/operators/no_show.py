"""Predicting which appointments the patient will miss.

Past appointments that were completed (label 0) or missed (label 1) before ``as_of`` are
the labelled rows.  Rows whose appointment number is divisible by five are held out for
measuring the model; the rest train a logistic regression over attributes of the visit
(type, hour, weekday, month, clinic), of the patient (age at the visit, gender, whether and
how insurance is recorded) and of the doctor (specialty).  The model then scores the
held-out rows and every still-open appointment on or after ``as_of``.

Everything runs as Spark ML stages, so feature building, training (a distributed
tree-aggregated optimisation) and scoring scale with the cluster.  Patient attributes are
reduced to one row per patient id before they are joined, so repeated patient rows do not
multiply appointments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.joins import bounded_broadcast
from carepulse.session import checkpoint_root

DEFAULT_AS_OF = "2024-10-01"
HOLDOUT_MODULUS = 5

# The regularised logistic loss converges well within this many iterations here.
MAX_ITERATIONS = 25

CATEGORICAL = ["appointment_type", "hour", "weekday", "month", "clinic_id", "gender", "insurance_state", "doctor_specialty"]
NUMERIC = ["age", "age_squared"]


def _patient_attributes(stg_patients: DataFrame) -> DataFrame:
    company = F.col("insurance_company")
    state = (
        F.when(company.isNull(), "null")
        .when(company == "", "empty")
        .when(company == "N/A", "na")
        .otherwise("insured")
    )
    return (
        stg_patients.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.min("birth_date").alias("birth_date"),
            F.min(F.upper("gender")).alias("gender"),
            F.min(state).alias("insurance_state"),
        )
    )


def appointment_features(
    stg_appointments: DataFrame, stg_patients: DataFrame, stg_doctors: DataFrame
) -> DataFrame:
    """One feature row per appointment row, with patient and doctor attributes attached."""
    doctors = bounded_broadcast(stg_doctors.select("doctor_id", F.col("specialty").alias("doctor_specialty")))
    date = F.col("scheduled_date")
    age = (F.year(date) - F.year("birth_date")).cast("double")
    return (
        stg_appointments.join(_patient_attributes(stg_patients), "patient_id", "left")
        .join(doctors, "doctor_id", "left")
        .select(
            "appointment_id",
            "status",
            "scheduled_date",
            F.coalesce("appointment_type", F.lit("unknown")).alias("appointment_type"),
            F.coalesce(F.substring("scheduled_time", 1, 2), F.lit("unknown")).alias("hour"),
            F.coalesce(F.dayofweek(date).cast("string"), F.lit("unknown")).alias("weekday"),
            F.coalesce(F.month(date).cast("string"), F.lit("unknown")).alias("month"),
            F.coalesce("clinic_id", F.lit("unknown")).alias("clinic_id"),
            F.coalesce("gender", F.lit("unknown")).alias("gender"),
            F.coalesce("insurance_state", F.lit("unknown")).alias("insurance_state"),
            F.coalesce("doctor_specialty", F.lit("unknown")).alias("doctor_specialty"),
            F.coalesce(age, F.lit(40.0)).alias("age"),
            F.coalesce(age * age, F.lit(1600.0)).alias("age_squared"),
        )
    )


def _pipeline() -> Pipeline:
    indexed = [f"{c}_index" for c in CATEGORICAL]
    encoded = [f"{c}_vector" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_ITERATIONS, regParam=0.001, standardization=True),
        ]
    )


def no_show_model(
    stg_appointments: DataFrame,
    stg_patients: DataFrame,
    stg_doctors: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """No-show probability for held-out past appointments and for open appointments.

    Returns appointment_id, holdout (true for held-out rows, false for open ones), label
    (1 missed, 0 attended, NULL when open) and no_show_probability in [0, 1].
    """
    cutoff = F.lit(str(as_of)).cast("date")
    number = F.regexp_replace("appointment_id", r"[^0-9]", "")
    held_out = F.when(number != "", (number.cast("decimal(38,0)") % HOLDOUT_MODULUS) == 0).otherwise(F.lit(False))
    status = F.col("status")
    is_labelled = status.isin("completed", "no_show") & (F.col("scheduled_date") < cutoff)
    is_open = (status == "scheduled") & (F.col("scheduled_date") >= cutoff)
    # The rows to learn from and to score are computed once and checkpointed to the shared
    # checkpoint folder: every ML stage reads them, and a lost executor resumes from there.
    checkpoint_root(stg_appointments.sparkSession)
    rows = (
        appointment_features(stg_appointments.where(is_labelled | is_open), stg_patients, stg_doctors)
        .select(
            "*",
            F.when(is_labelled, (status == "no_show").cast("int")).alias("label"),
            (is_labelled & held_out).alias("holdout"),
        )
        .checkpoint(eager=True)
    )
    labelled = rows.where(F.col("label").isNotNull())
    open_rows = rows.where(F.col("label").isNull())
    model = _pipeline().fit(labelled.where(~F.col("holdout")))
    to_score = labelled.where(F.col("holdout")).unionByName(open_rows)
    return model.transform(to_score).select(
        "appointment_id",
        "holdout",
        "label",
        vector_to_array("probability")[1].alias("no_show_probability"),
    )
