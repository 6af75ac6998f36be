"""What doctors do in a day, and what was charged for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.measures import MONEY_TOTAL, money_sum
from carepulse.operators.joins import bounded_broadcast
from carepulse.operators.reports import is_completed


def _seconds_of_day(time: str) -> str:
    return f"cast(substr({time}, 1, 2) as int) * 3600 + cast(substr({time}, 4, 2) as int) * 60 + cast(substr({time}, 7, 2) as int)"


def doctor_day_workload(
    stg_appointments: DataFrame, stg_appointment_treatments: DataFrame, stg_treatments_catalog: DataFrame
) -> DataFrame:
    """Per doctor and day: completed visits, treatment minutes and the most visits at once.

    A visit lasts as long as its treatments together, past midnight if need be; one that ends as
    another starts does not overlap it.  Repeated rows of visits and lines count once.

    Starts and ends are summed per moment before they are put in order, so a doctor with very many
    visits still has at most one row per second of the day to order.
    """
    durations = stg_treatments_catalog.select("treatment_code", "duration_minutes")
    lines = stg_appointment_treatments.select("appointment_id", "appointment_treatment_id", "treatment_code").distinct()
    lengths = (
        lines.join(bounded_broadcast(durations), "treatment_code")
        .groupBy("appointment_id")
        .agg(F.sum("duration_minutes").alias("minutes"))
    )
    visits = (
        stg_appointments.where(is_completed() & F.col("doctor_id").isNotNull() & F.col("scheduled_date").isNotNull())
        .select("appointment_id", "doctor_id", F.col("scheduled_date").alias("date"), "scheduled_time")
        .distinct()
        .join(lengths, "appointment_id", "left")
        .select("doctor_id", "date", F.expr(_seconds_of_day("scheduled_time")).alias("start"), F.expr("coalesce(minutes, 0)").alias("minutes"))
    )
    running = F.expr("if(minutes > 0, 1, 0)")
    changes = visits.select(
        "doctor_id",
        "date",
        F.explode(
            F.array(
                F.struct(F.col("start").cast("long").alias("moment"), running.alias("change"), F.lit(1).alias("visit"), "minutes"),
                F.struct((F.col("start") + 60 * F.col("minutes")).alias("moment"), (-running).alias("change"), F.lit(0).alias("visit"), F.lit(0).cast("long").alias("minutes")),
            )
        ).alias("event"),
    )
    moments = changes.groupBy("doctor_id", "date", "event.moment").agg(
        F.sum("event.change").alias("change"), F.sum("event.visit").alias("visits"), F.sum("event.minutes").alias("minutes")
    )
    so_far = Window.partitionBy("doctor_id", "date").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    return (
        moments.withColumn("parallel", F.sum("change").over(so_far))
        .groupBy("doctor_id", "date")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("minutes").alias("treatment_minutes"),
            F.max("parallel").alias("peak_parallel"),
        )
    )


def invoice_line_reconciliation(stg_billing: DataFrame, stg_appointment_treatments: DataFrame) -> DataFrame:
    """Per appointment: what was invoiced, what its treatments cost, and which of them is more.

    Re-sent rows count once.  Both sides are summed in one aggregation over their union, so several
    invoices and several lines of an appointment never meet in a join.
    """
    nothing = F.lit(None).cast("decimal(10,2)")
    invoices = stg_billing.select("appointment_id", "billing_id", "total_amount").distinct()
    lines = stg_appointment_treatments.select("appointment_id", "appointment_treatment_id", "treatment_code", "actual_price").distinct()
    amounts = invoices.select("appointment_id", F.coalesce("total_amount", F.lit(0)).cast("decimal(10,2)").alias("billed"), nothing.alias("performed")).unionByName(
        lines.select("appointment_id", nothing.alias("billed"), F.coalesce("actual_price", F.lit(0)).cast("decimal(10,2)").alias("performed"))
    )
    sums = amounts.groupBy("appointment_id").agg(money_sum("billed").alias("billed"), money_sum("performed").alias("performed"))
    difference = F.coalesce("billed", F.lit(0)) - F.coalesce("performed", F.lit(0))
    state = (
        F.when(F.col("billed").isNull(), "unbilled")
        .when(F.col("performed").isNull(), "no_treatment")
        .when(difference == 0, "equal")
        .when(difference < 0, "under")
        .otherwise("over")
    )
    return sums.select("appointment_id", "billed", "performed", difference.cast(MONEY_TOTAL).alias("difference"), state.alias("state"))
