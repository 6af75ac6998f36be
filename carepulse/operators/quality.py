"""Data-quality checks on the warehouse.

The generic checks find duplicate keys, NULLs, values outside a domain and values outside
a range.  ``quality_report`` evaluates the warehouse's 53 column assertions and returns one
row per rule with its failure count; a failing rule never stops the report.  Every check is
an aggregation, so it runs on the executors and returns a small result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.measures import count_where

# Primary key of each of the 24 models.
PRIMARY_KEYS = {
    "stg_clinics": "clinic_id",
    "stg_doctors": "doctor_id",
    "stg_patients": "patient_id",
    "stg_treatments_catalog": "treatment_code",
    "stg_appointments": "appointment_id",
    "stg_appointment_treatments": "appointment_treatment_id",
    "stg_billing": "billing_id",
    "int_clinics": "clinic_id",
    "int_doctors": "doctor_id",
    "int_patients": "patient_id",
    "int_treatments_catalog": "treatment_code",
    "int_appointments": "appointment_id",
    "int_appointment_treatments": "appointment_treatment_id",
    "int_billing": "billing_id",
    "dim_clinic": "clinic_id",
    "dim_doctor": "doctor_id",
    "dim_patient": "patient_id",
    "dim_treatment": "treatment_code",
    "dim_date": "date_id",
    "dim_appointments": "appointment_id",
    "fact_billing": "billing_id",
    "fact_appointment_treatments": "appointment_treatment_id",
    "gold_financial_analytics": "billing_id",
    "gold_medical_performance": "appointment_id",
}

# Further not-NULL assertions on the gold tables.
EXTRA_NOT_NULL = (
    ("gold_financial_analytics", "doctor_id"),
    ("gold_financial_analytics", "total_amount"),
    ("gold_medical_performance", "status"),
    ("gold_medical_performance", "year"),
)

# The one accepted-values assertion of the warehouse.
ACCEPTED_VALUES_RULES = (("gold_financial_analytics", "revenue_source", ("Insurance", "Direct")),)

# Documented domains of the enumerations, after staging.
DOMAINS = (
    ("gold_financial_analytics", "revenue_source", ("Insurance", "Direct")),
    ("stg_appointments", "status", ("completed", "cancelled", "scheduled", "no_show")),
    ("stg_appointments", "appointment_type", ("first_visit", "review", "follow_up")),
    ("stg_billing", "payment_status", ("paid", "pending", "overdue", "cancelled")),
    ("stg_billing", "payment_method", ("insurance", "direct")),
    ("stg_doctors", "contract_type", ("employee", "contractor")),
    ("stg_patients", "gender", ("O", "F", "M")),
)

# Entity keys checked for repeats in the staged tables.
STAGED_ENTITY_KEYS = (
    ("stg_clinics", "clinic_id"),
    ("stg_doctors", "doctor_id"),
    ("stg_patients", "patient_id"),
    ("stg_treatments_catalog", "treatment_code"),
    ("stg_appointments", "appointment_id"),
    ("stg_appointment_treatments", "appointment_treatment_id"),
    ("stg_billing", "billing_id"),
)


# --- generic checks ----------------------------------------------------------------------


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL rows per column, zero counts included, in one pass over ``df``."""
    counts = df.agg(*[count_where(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return counts.select(F.inline(pairs))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_accepted_range(
    df: DataFrame, column: str, low=None, high=None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Rows whose ``column`` lies outside the inclusive bounds; NULL values are not reported."""
    c = F.col(column)
    outside = F.lit(False)
    if low is not None:
        outside = outside | (c < F.lit(low))
    if high is not None:
        outside = outside | (c > F.lit(high))
    rows = df.where(c.isNotNull() & outside)
    return rows.select(*keep) if keep else rows


# --- warehouse checks --------------------------------------------------------------------


def staged_duplicate_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Entity keys occurring in two or more rows of their staged table."""
    parts = [
        check_unique(models[table], key).select(F.lit(table).alias("table_name"), "key_value", "occurrences")
        for table, key in STAGED_ENTITY_KEYS
    ]
    return _union(parts)


def asserted_not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    """NULL rows of every column asserted never NULL: 24 keys and four gold columns."""
    columns: dict[str, list[str]] = {t: [k] for t, k in PRIMARY_KEYS.items()}
    for table, column in EXTRA_NOT_NULL:
        columns[table].append(column)
    parts = [
        check_not_null(models[table], cols).select(F.lit(table).alias("table_name"), "column_name", "null_rows")
        for table, cols in columns.items()
    ]
    return _union(parts)


def values_outside_domains(models: Mapping[str, DataFrame]) -> DataFrame:
    """Values outside each enumeration's documented domain, case-sensitive, with counts."""
    parts = [
        check_accepted_values(models[table], column, values).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
        )
        for table, column, values in DOMAINS
    ]
    return _union(parts)


def negative_invoices(stg_billing: DataFrame) -> DataFrame:
    """Invoices whose total is below zero, each repeated row reported."""
    return check_accepted_range(stg_billing, "total_amount", low=0, keep=["billing_id", "total_amount"])


# A further rule: table, column, rule (unique, not_null or accepted_values), the accepted
# values (for accepted_values) and the severity reported when it fails (fail or warn).
QualityRule = tuple[str, str, str, Sequence[str], str]

# Rules proposed for the warehouse that should warn rather than fail, for example a clinic
# whose trade name is missing: the row is still usable, but the reports group it as NULL.
ADVISORY_RULES: tuple[QualityRule, ...] = (("dim_clinic", "clinic_name", "not_null", (), "warn"),)


def quality_report(models: Mapping[str, DataFrame], extra_rules: Sequence[QualityRule] = ()) -> DataFrame:
    """The 53 assertions: unique and not_null on every model's key, not_null on four gold
    columns and accepted values on the revenue source; one row per rule.

    failures counts distinct repeated values for unique, NULL rows for not_null and
    distinct values outside the list for accepted_values; status is pass when there are
    none, else fail.  Each table is read once: one grouping by its key yields the key's
    repeats and NULLs (the NULL key is its own group) together with the NULLs of the
    table's other asserted columns.  ``extra_rules`` (such as ``ADVISORY_RULES``) add rows
    whose failing status is their own severity, so a rule can warn instead of failing.
    """
    parts = []
    for table, key in PRIMARY_KEYS.items():
        extra = [c for t, c in extra_not_null(table)]
        per_key = models[table].groupBy(key).agg(
            F.count(F.lit(1)).alias("n"),
            *[count_where(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(extra)],
        )
        is_null_key = F.col(key).isNull()
        totals = per_key.agg(
            count_where(~is_null_key & (F.col("n") > 1)).alias("unique_failures"),
            F.coalesce(F.sum(F.when(is_null_key, F.col("n"))), F.lit(0)).cast("long").alias("null_failures"),
            *[F.coalesce(F.sum(f"null_{i}"), F.lit(0)).cast("long").alias(f"extra_{i}") for i in range(len(extra))],
        )
        rules = [
            F.struct(F.lit(key).alias("column_name"), F.lit("unique").alias("rule"), F.col("unique_failures").alias("failures")),
            F.struct(F.lit(key).alias("column_name"), F.lit("not_null").alias("rule"), F.col("null_failures").alias("failures")),
        ] + [
            F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"), F.col(f"extra_{i}").alias("failures"))
            for i, c in enumerate(extra)
        ]
        parts.append(totals.select(F.lit(table).alias("table_name"), F.inline(F.array(*rules))))
    for table, column, values in ACCEPTED_VALUES_RULES:
        parts.append(
            check_accepted_values(models[table], column, values)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit("accepted_values").alias("rule"),
                "failures",
            )
        )
    report = _union(parts).withColumn("failures", F.col("failures").cast("long"))
    report = report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    if extra_rules:
        report = report.unionByName(_extra_rule_results(models, extra_rules))
    return report


def _extra_rule_results(models: Mapping[str, DataFrame], rules: Sequence[QualityRule]) -> DataFrame:
    parts = []
    for table, column, rule, values, severity in rules:
        df, c = models[table], F.col(column)
        if rule == "unique":
            failures = df.where(c.isNotNull()).groupBy(c).count().agg(count_where(F.col("count") > 1).alias("failures"))
        elif rule == "not_null":
            failures = df.agg(count_where(c.isNull()).alias("failures"))
        elif rule == "accepted_values":
            failures = check_accepted_values(df, column, values).agg(F.count(F.lit(1)).alias("failures"))
        else:
            raise ValueError(f"unknown rule {rule!r}")
        parts.append(
            failures.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col("failures").cast("long").alias("failures"),
                F.when(F.col("failures") == 0, "pass").otherwise(F.lit(severity)).alias("status"),
            )
        )
    return _union(parts)


def extra_not_null(table: str) -> list[tuple[str, str]]:
    """The further not-NULL assertions on ``table``."""
    return [(t, c) for t, c in EXTRA_NOT_NULL if t == table]


# --- audits on the gold tables -----------------------------------------------------------


def orphan_billings(fin: DataFrame) -> DataFrame:
    """Invoices without a clinic name, and all invoices (orphans are expected below 1%)."""
    return fin.agg(
        count_where(F.col("clinic_name").isNull()).alias("orphan_invoices"),
        F.count(F.lit(1)).alias("total_invoices"),
    )


def orphan_appointments(med: DataFrame) -> DataFrame:
    """Appointments without a year, which happens exactly when their date is NULL."""
    return med.agg(count_where(F.col("year").isNull()).alias("orphan_appointments"))


def revenue_source_counts(fin: DataFrame) -> DataFrame:
    """Rows per revenue source."""
    return fin.groupBy("revenue_source").agg(F.count(F.lit(1)).alias("rows"))


def year_range(fin: DataFrame) -> DataFrame:
    """First and last year present."""
    return fin.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def doctors_missing_from_medical(fin: DataFrame, med: DataFrame) -> DataFrame:
    """Doctor names with invoices but no appointment; a NULL name never matches, so it is
    reported when present."""
    invoiced = fin.select("doctor_name").distinct()
    seen = med.select("doctor_name").distinct()
    return invoiced.join(seen, "doctor_name", "left_anti")


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
