"""Continuous versions of appointment staging and of two monthly reports.

Each job is a Structured Streaming query whose progress lives in a checkpoint folder, so a
stopped query restarts where it left off:

* staging appends cleaned appointment rows to a Parquet table through the file sink, which
  records each committed batch and so never loses or repeats a row after a restart;
* the completed-appointment counter keeps its running totals in the state store and
  rewrites its small result table after every batch, so replaying a batch after a failure
  rewrites the same table;
* the revenue counter matches the invoices and appointments of each batch with all earlier
  ones and stores how the totals change under the batch id, so a replayed batch rewrites the
  same change.

No watermark is set: every late row still counts in its own month, and the state holds one
row per clinic and month, which stays small however long the stream runs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepulse.functions.cleaning import full_name
from carepulse.functions.measures import MONEY_TOTAL
from carepulse.operators import staging
from carepulse.operators.joins import bounded_broadcast
from carepulse.operators.reports import is_completed
from carepulse.session import configure
from carepulse.sources.extracts import read_extract
from carepulse.streaming.sources import read_extract_stream

APPOINTMENT_COLUMNS = [
    "appointment_id",
    "patient_id",
    "doctor_id",
    "clinic_id",
    "scheduled_date",
    "scheduled_time",
    "status",
    "appointment_type",
    "doctor_specialty",
    "clinic_city",
]

BILLING_COLUMNS = [
    "billing_id",
    "appointment_id",
    "patient_id",
    "total_amount",
    "insurance_covered",
    "patient_copay",
    "billing_date",
    "payment_status",
    "payment_method",
]


def _wait(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
    return query


def stage_appointments_continuously(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean arriving appointment rows exactly as batch staging does and append them to the
    Parquet table ``sink``.  A row that cannot be cast fails the query instead of being
    dropped.  With ``available_now`` the query processes what has arrived and stops."""
    configure(spark)
    stream = read_extract_stream(spark, source, "appointments", APPOINTMENT_COLUMNS, fmt, max_files_per_trigger)
    writer = (
        staging.stg_appointments(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _wait(writer.start(), available_now)


def _clinic_labels(spark: SparkSession, source: str, fmt: str) -> DataFrame:
    clinics = staging.stg_clinics(read_extract(spark, source, "clinics", fmt))
    return bounded_broadcast(clinics.select("clinic_id", "clinic_name"))


def _rewrite_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def count_completed_continuously(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep completed appointments per year, month and clinic name current in ``sink``.

    Appointments arrive as a stream; clinics and doctors are read whole.  Every arriving
    row counts on its own, so a repeated row counts twice and a re-sent row with a new
    status is an additional row.
    """
    configure(spark)
    stream = read_extract_stream(spark, source, "appointments", APPOINTMENT_COLUMNS, fmt, max_files_per_trigger)
    doctors = staging.stg_doctors(read_extract(spark, source, "doctors", fmt))
    known_doctors = bounded_broadcast(doctors.select("doctor_id", full_name("first_name", "last_name").alias("doctor_name")))
    appointments = staging.stg_appointments(stream)
    # Every medical row has a doctor lookup, which may multiply rows for a repeated doctor key.
    labelled = appointments.join(_clinic_labels(spark, source, fmt), "clinic_id", "left").join(
        known_doctors, "doctor_id", "left"
    )
    counts = (
        labelled.where(is_completed())
        .groupBy(
            F.year("scheduled_date").cast("long").alias("year"),
            F.month("scheduled_date").cast("long").alias("month"),
            "clinic_name",
        )
        .agg(F.count("appointment_id").alias("completed_appointments"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_rewrite_table(sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _wait(writer.start(), available_now)


# The revenue counter's tables; each batch writes its own folder of each.
BATCH_COLUMN = "batch_id"
REVENUE_KEYS = ["clinic_name", "year", "month"]
VISITS = "appointment_id string, clinic_name string, year bigint, month bigint"
INVOICES = "appointment_id string, total_amount decimal(20,2)"
CHANGES = "clinic_name string, year bigint, month bigint, invoices bigint, priced bigint, revenue decimal(20,2)"

# Largest number of rows of one micro-batch broadcast to the tables of earlier batches.
BATCH_BROADCAST_MAX_ROWS = 2_000_000


def _visits(spark: SparkSession, source: str, appointments: DataFrame, fmt: str) -> DataFrame:
    """Clinic name, year and month of each appointment row, once per matching doctor row."""
    doctors = staging.stg_doctors(read_extract(spark, source, "doctors", fmt))
    return (
        appointments.where(F.col("appointment_id").isNotNull())
        .join(_clinic_labels(spark, source, fmt), "clinic_id", "left")
        .join(bounded_broadcast(doctors.select("doctor_id")), "doctor_id", "left")
        .select(
            "appointment_id",
            "clinic_name",
            F.year("scheduled_date").cast("long").alias("year"),
            F.month("scheduled_date").cast("long").alias("month"),
        )
    )


def revenue_changes(
    new_invoices: DataFrame, old_invoices: DataFrame, new_visits: DataFrame, old_visits: DataFrame
) -> DataFrame:
    """How new invoices and new appointment rows change revenue per clinic name and month.

    An invoice counts once for each row of its appointment, and in the NULL group while there
    is none.  So new invoices meet all rows of their appointments, old invoices meet the new
    rows, and old invoices leave the NULL group when their appointment's first row arrives.
    Only the new rows are broadcast, after a size check; the old tables aren't shuffled then.
    """
    ids = new_invoices.select("appointment_id").distinct()
    visits = new_visits.unionByName(old_visits).join(
        bounded_broadcast(ids, BATCH_BROADCAST_MAX_ROWS), "appointment_id", "left_semi"
    )
    counted = new_invoices.join(visits, "appointment_id", "left").withColumn("times", F.lit(1))

    arrived = new_visits.select("appointment_id").distinct()
    known = old_visits.join(bounded_broadcast(arrived, BATCH_BROADCAST_MAX_ROWS), "appointment_id", "left_semi")
    first = arrived.join(known, "appointment_id", "left_anti")
    moves = new_visits.withColumn("times", F.lit(1)).unionByName(
        first.withColumn("times", F.lit(-1)), allowMissingColumns=True
    )
    moved = old_invoices.join(bounded_broadcast(moves, BATCH_BROADCAST_MAX_ROWS), "appointment_id")
    return (
        counted.unionByName(moved)
        .groupBy(*REVENUE_KEYS)
        .agg(
            F.sum("times").alias("invoices"),
            F.sum(F.when(F.col("total_amount").isNotNull(), F.col("times")).otherwise(0)).alias("priced"),
            F.sum(F.col("total_amount") * F.col("times")).cast(MONEY_TOTAL).alias("revenue"),
        )
    )


def _revenue_batch(spark: SparkSession, sink: str):
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        def split(name: str, schema: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
            """The batch's rows of a table, once stored, and those of earlier batches."""
            rows.write.mode("overwrite").parquet(f"{sink}/{name}/{BATCH_COLUMN}={batch_id}")
            table = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(f"{sink}/{name}")
            new, old = F.col(BATCH_COLUMN) == batch_id, F.col(BATCH_COLUMN) < batch_id
            return table.where(new).drop(BATCH_COLUMN), table.where(old).drop(BATCH_COLUMN)

        visits = batch.where("is_visit").select("appointment_id", *REVENUE_KEYS)
        invoices = batch.where("NOT is_visit").select("appointment_id", "total_amount")
        new_visits, old_visits = split("visits", VISITS, visits)
        new_invoices, old_invoices = split("invoices", INVOICES, invoices)
        changes = revenue_changes(new_invoices, old_invoices, new_visits, old_visits)
        changes.coalesce(1).write.mode("overwrite").parquet(f"{sink}/changes/{BATCH_COLUMN}={batch_id}")

    return add_batch


def read_running_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """The current revenue per clinic name, year and month kept by the revenue stream."""
    try:
        changes = spark.read.schema(CHANGES).parquet(f"{sink}/changes")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        changes = spark.createDataFrame([], CHANGES)
    totals = changes.groupBy(*REVENUE_KEYS).agg(*[F.sum(c).alias(c) for c in ("invoices", "priced", "revenue")])
    revenue = F.when(F.col("priced") > 0, F.col("revenue")).cast(MONEY_TOTAL)
    return totals.where("invoices > 0").select(*REVENUE_KEYS, revenue.alias("revenue"))


def sum_revenue_continuously(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep revenue per clinic name and appointment month current under ``sink`` while
    invoices and appointments arrive as streams; read it with ``read_running_revenue``.

    Either may arrive first, however much later the other comes: an invoice counts in the
    NULL group until its appointment is there, and from then on in the visit's month.
    Clinics and doctors are read whole at the start.
    """
    configure(spark)
    appointments = read_extract_stream(spark, source, "appointments", APPOINTMENT_COLUMNS, fmt, max_files_per_trigger)
    billing = read_extract_stream(spark, source, "billing", BILLING_COLUMNS, fmt, max_files_per_trigger)
    visits = _visits(spark, source, staging.stg_appointments(appointments), fmt).withColumn("is_visit", F.lit(True))
    invoices = staging.stg_billing(billing).select(
        "appointment_id", F.col("total_amount").cast(MONEY_TOTAL).alias("total_amount"), F.lit(False).alias("is_visit")
    )
    writer = (
        visits.unionByName(invoices, allowMissingColumns=True)
        .writeStream.foreachBatch(_revenue_batch(spark, sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _wait(writer.start(), available_now)
