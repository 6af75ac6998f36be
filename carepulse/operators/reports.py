"""Business reports over the star schema and the gold tables.

Each report is a grouped aggregation.  Money is summed exactly as decimal; averages and
percentages come from exact sums and counts.  Reports group by *names* where the business
asks by name, so namesake doctors and clinics merge; orphan facts form a NULL group.

Where a report pairs rows many to many (invoices with completed appointments, treatment
lines with repeated appointments), the pairing is done by weight: one side is first counted
per join key, and each row of the other side contributes ``value * count``.  This gives the
same sums, counts and extremes as the row-by-row pairing without ever materialising the
pairs, whose number grows quadratically within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.measures import (
    MONEY_TOTAL,
    count_where,
    exact_mean,
    money_sum,
    rounded_percentage,
    rounded_quotient,
)
from carepulse.operators.joins import bounded_broadcast

COMPLETED = "completed"


def is_completed(status: str | Column = "status") -> Column:
    """Status equal to completed, compared case-insensitively."""
    s = F.col(status) if isinstance(status, str) else status
    return F.lower(s) == F.lit(COMPLETED)


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


# ---------------------------------------------------------------------------------------
# Headline indicators
# ---------------------------------------------------------------------------------------


def revenue_by_clinic_month(fin: DataFrame) -> DataFrame:
    """Revenue per clinic name and month of the appointment, every payment status counted.

    Clinics sharing a name merge; orphan invoices give a NULL row.
    """
    return (
        fin.groupBy("clinic_name", "year", "month")
        .agg(money_sum("total_amount").alias("revenue"))
        .orderBy(F.col("year").asc(), F.col("month").asc(), _desc("revenue"))
    )


def top_doctors_by_completed(med: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` doctor names with the most completed appointments (namesakes merge)."""
    return (
        med.where(is_completed())
        .groupBy("doctor_name")
        .agg(F.count("appointment_id").alias("completed_count"))
        .orderBy(_desc("completed_count"), _asc("doctor_name"))
        .limit(k)
    )


def completed_weights(med: DataFrame, keys: list[str], match_keys: list[str]) -> DataFrame:
    """Completed rows of ``med`` counted per ``keys`` as ``weight``.

    Rows with a NULL in any of ``match_keys`` can never match a join and are left out.
    """
    rows = med.where(is_completed())
    for k in match_keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("weight"))


def treatment_cost_by_specialty(lines: DataFrame, med: DataFrame) -> DataFrame:
    """Average and total line price by the specialty of the appointment's doctor.

    Every line pairs with every medical row of its appointment (no status filter), so a
    repeated appointment multiplies its lines; the pairing is done by weight.
    """
    weights = (
        med.where(F.col("appointment_id").isNotNull())
        .groupBy("appointment_id", "doctor_specialty")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    paired = lines.select("appointment_id", "actual_price").join(weights, "appointment_id", "inner")
    total = F.sum(F.col("actual_price") * F.col("weight"))
    priced = F.sum(F.when(F.col("actual_price").isNotNull(), F.col("weight")))
    return (
        paired.groupBy("doctor_specialty")
        .agg(total.alias("total"), priced.alias("priced"))
        .select(
            "doctor_specialty",
            exact_mean(F.col("total"), F.col("priced")).alias("avg_treatment_cost"),
            F.col("total").cast(MONEY_TOTAL).alias("total_specialty_revenue"),
        )
        .orderBy(_desc("avg_treatment_cost"))
    )


def revenue_source_share(fin: DataFrame) -> DataFrame:
    """Revenue and invoices of insured versus direct invoices, with each share of revenue.

    The grand total is a window over the aggregated rows, of which there are at most two.
    """
    by_source = fin.groupBy("revenue_source").agg(
        money_sum("total_amount").alias("total_revenue"),
        F.count("billing_id").alias("num_invoices"),
    )
    grand_total = F.sum("total_revenue").over(Window.partitionBy())
    return by_source.select(
        "revenue_source",
        "total_revenue",
        "num_invoices",
        rounded_percentage(F.col("total_revenue"), grand_total).alias("pct"),
    )


def top_treatments_by_billing(lines: DataFrame, dim_treatment: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` active treatment names with the highest billed line total."""
    names = bounded_broadcast(dim_treatment.select("treatment_code", "treatment_name"))
    return (
        lines.select("treatment_code", "actual_price")
        .join(names, "treatment_code", "inner")
        .groupBy("treatment_name")
        .agg(money_sum("actual_price").alias("total_billing"))
        .orderBy(_desc("total_billing"), _asc("treatment_name"))
        .limit(k)
    )


# ---------------------------------------------------------------------------------------
# Business questions
# ---------------------------------------------------------------------------------------


def completed_by_clinic_month(med: DataFrame) -> DataFrame:
    """Completed appointments per year, month and clinic name."""
    return (
        med.where(is_completed())
        .groupBy("year", "month", "clinic_name")
        .agg(F.count("appointment_id").alias("completed_appointments"))
        .orderBy(_asc("year"), _asc("month"), _desc("completed_appointments"))
    )


def revenue_by_clinic(fin: DataFrame) -> DataFrame:
    """Revenue, insurance, copay and invoice count per clinic name."""
    return (
        fin.groupBy("clinic_name")
        .agg(
            money_sum("total_amount").alias("total_revenue"),
            money_sum("insurance_amount").alias("total_insurance"),
            money_sum("copay_amount").alias("total_copay"),
            F.count("billing_id").alias("total_invoices"),
        )
        .orderBy(_desc("total_revenue"))
    )


def insurance_coverage_by_clinic(fin: DataFrame) -> DataFrame:
    """Per clinic name: revenue, insured amount, remainder after cover and copay, insured
    percentage and invoice counts by revenue source."""
    sums = fin.groupBy("clinic_name").agg(
        money_sum("total_amount").alias("total_revenue"),
        money_sum("insurance_amount").alias("insurance_revenue"),
        money_sum("copay_amount").alias("copay_revenue"),
        count_where(F.col("revenue_source") == "Insurance").alias("insurance_invoices"),
        count_where(F.col("revenue_source") == "Direct").alias("direct_invoices"),
    )
    remainder = F.col("total_revenue") - F.col("insurance_revenue") - F.col("copay_revenue")
    return sums.select(
        "clinic_name",
        "total_revenue",
        "insurance_revenue",
        remainder.cast(MONEY_TOTAL).alias("out_of_pocket"),
        rounded_percentage(F.col("insurance_revenue"), F.col("total_revenue")).alias("insurance_pct"),
        "insurance_invoices",
        "direct_invoices",
    ).orderBy(_desc("insurance_pct"))


def bill_stats_by_specialty(fin: DataFrame, med: DataFrame) -> DataFrame:
    """Invoice statistics per specialty, matching invoices to completed appointments of the
    same doctor name, clinic name, year and month, many to many.

    An invoice counts once per matching completed appointment, so ``total_revenue`` is
    deliberately inflated and the average is weighted by the matches; the treatment-line
    report by specialty is the sound revenue measure.  Completed appointments are counted
    per key first and joined as weights, which avoids the quadratic pairing.
    """
    keys = ["doctor_name", "clinic_name", "year", "month"]
    weights = completed_weights(med, keys + ["doctor_specialty"], keys)
    paired = fin.select(*keys, "billing_id", "total_amount").join(weights, keys, "inner")
    amount = F.col("total_amount")
    weighted_total = F.sum(amount * F.col("weight"))
    priced = F.sum(F.when(amount.isNotNull(), F.col("weight")))
    return (
        paired.groupBy("doctor_specialty")
        .agg(
            F.countDistinct("billing_id").alias("num_bills"),
            weighted_total.alias("total"),
            priced.alias("priced"),
            F.min(amount).alias("min_cost"),
            F.max(amount).alias("max_cost"),
        )
        .select(
            "doctor_specialty",
            "num_bills",
            rounded_quotient(F.col("total"), F.col("priced")).alias("avg_cost_per_bill"),
            "min_cost",
            "max_cost",
            F.round(F.col("total"), 2).cast("decimal(38,2)").alias("total_revenue"),
        )
        .orderBy(_desc("avg_cost_per_bill"))
    )


def top_doctors_by_revenue(fin: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` doctor and clinic name pairs with the highest invoiced revenue."""
    return (
        fin.groupBy("doctor_name", "clinic_name")
        .agg(
            F.count("billing_id").alias("num_invoices"),
            F.sum("total_amount").alias("total"),
            F.count("total_amount").alias("priced"),
            F.sum("insurance_amount").alias("insurance"),
        )
        .select(
            "doctor_name",
            "clinic_name",
            "num_invoices",
            F.round("total", 2).cast(MONEY_TOTAL).alias("total_revenue"),
            rounded_quotient(F.col("total"), F.col("priced")).alias("avg_revenue_per_invoice"),
            F.round("insurance", 2).cast(MONEY_TOTAL).alias("total_insurance_billed"),
        )
        .orderBy(_desc("total_revenue"), _asc("doctor_name"), _asc("clinic_name"))
        .limit(k)
    )


def top_treatments_by_frequency(lines: DataFrame, dim_treatment: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` active treatment names performed most often, with billed total and mean."""
    names = bounded_broadcast(dim_treatment.select("treatment_code", "treatment_name"))
    return (
        lines.select("treatment_code", "appointment_treatment_id", "actual_price")
        .join(names, "treatment_code", "inner")
        .groupBy("treatment_name")
        .agg(
            F.count("appointment_treatment_id").alias("frequency"),
            F.sum("actual_price").alias("total"),
            F.count("actual_price").alias("priced"),
        )
        .select(
            "treatment_name",
            "frequency",
            F.round("total", 2).cast(MONEY_TOTAL).alias("total_billed"),
            rounded_quotient(F.col("total"), F.col("priced")).alias("avg_price"),
        )
        .orderBy(_desc("frequency"), _asc("treatment_name"))
        .limit(k)
    )


# ---------------------------------------------------------------------------------------
# Exploratory and documented reports
# ---------------------------------------------------------------------------------------


def revenue_by_month_of_year(bills: DataFrame) -> DataFrame:
    """Revenue per clinic id and calendar month number, pooling all years."""
    return bills.groupBy("clinic_id", F.month("date_id").cast("long").alias("month")).agg(
        money_sum("total_amount").alias("revenue")
    )


def revenue_by_payment_method(bills: DataFrame) -> DataFrame:
    """Invoiced revenue per recorded payment method, which may disagree with cover."""
    return bills.groupBy("payment_method").agg(money_sum("total_amount").alias("total"))


def revenue_by_month_start(bills: DataFrame) -> DataFrame:
    """Revenue per clinic id and month, the month given as its first day."""
    return bills.groupBy("clinic_id", F.trunc("date_id", "month").alias("month")).agg(
        money_sum("total_amount").alias("total_revenue")
    )


def revenue_by_clinic_day(bills: DataFrame) -> DataFrame:
    """Revenue per clinic id and appointment day."""
    return bills.groupBy("clinic_id", "date_id").agg(money_sum("total_amount").alias("total_revenue"))


def completed_by_doctor_id(appointments: DataFrame) -> DataFrame:
    """Completed appointments per doctor id; unlike name-based reports, namesakes stay apart."""
    return (
        appointments.where(F.col("status") == COMPLETED)
        .groupBy("doctor_id")
        .agg(F.count(F.lit(1)).alias("completed_appointments"))
    )


def avg_cost_by_treatment(lines: DataFrame) -> DataFrame:
    """Unrounded mean line price per treatment code, inactive and unknown codes included."""
    return (
        lines.groupBy("treatment_code")
        .agg(F.sum("actual_price").alias("total"), F.count("actual_price").alias("priced"))
        .select("treatment_code", exact_mean(F.col("total"), F.col("priced")).alias("avg_cost"))
    )


def top_treatment_codes(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` treatment codes with the highest line revenue, inactive ones included."""
    return (
        lines.groupBy("treatment_code")
        .agg(money_sum("actual_price").alias("total_revenue"))
        .orderBy(_desc("total_revenue"), _asc("treatment_code"))
        .limit(k)
    )


def monthly_revenue_breakdown(fin: DataFrame) -> DataFrame:
    """Per year, month and clinic name: revenue, insured revenue and copay revenue."""
    return (
        fin.groupBy("year", "month", "clinic_name")
        .agg(
            money_sum("total_amount").alias("total_revenue"),
            money_sum("insurance_amount").alias("insurance_revenue"),
            money_sum("copay_amount").alias("copay_revenue"),
        )
        .orderBy(_asc("year"), _asc("month"), _asc("clinic_name"))
    )


def completed_by_specialty(med: DataFrame) -> DataFrame:
    """Completed appointments per doctor specialty (NULL for unknown doctors)."""
    return (
        med.where(is_completed())
        .groupBy("doctor_specialty")
        .agg(F.count(F.lit(1)).alias("total_appointments"))
        .orderBy(_desc("total_appointments"))
    )


def completion_rate_by_type(med: DataFrame) -> DataFrame:
    """Share of appointments completed, per appointment type."""
    return (
        med.groupBy("appointment_type")
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            count_where(is_completed()).alias("completed"),
        )
        .select(
            "appointment_type",
            "appointments",
            "completed",
            rounded_percentage(F.col("completed"), F.col("appointments")).alias("completion_rate_pct"),
        )
    )


def revenue_by_clinic_city_month(fin: DataFrame) -> DataFrame:
    """Revenue and invoices per clinic city, year and month of the appointment.

    Unlike the report by clinic name, two clinics sharing a trade name in different towns
    stay apart; orphan invoices form the NULL group.
    """
    return (
        fin.groupBy("clinic_city", "year", "month")
        .agg(money_sum("total_amount").alias("revenue"), F.count("billing_id").alias("invoices"))
        .orderBy(_asc("year"), _asc("month"), _desc("revenue"))
    )
