"""Profiling of the raw extracts and audits across layers.

These jobs describe the data rather than the business: NULL, empty and ``N/A`` counts per
column, spellings that differ only by case or padding, the shapes values come in, broken
references, keys that map to several values where normal form assumes one, invoice cover
and row and money totals per layer.  Columns are stacked into (column, value) rows inside
each table scan, so one pass per table feeds all of its columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.cleaning import repaired_clinic_key, trim_upper, value_shape
from carepulse.functions.measures import MONEY_TOTAL, count_where, rounded_percentage

# Enumeration-like raw columns whose spellings are compared.
CASE_VARIANT_COLUMNS = (
    ("clinics", "city"),
    ("doctors", "specialty"),
    ("doctors", "contract_type"),
    ("patients", "city"),
    ("patients", "gender"),
    ("treatments_catalog", "specialty"),
    ("appointments", "status"),
    ("appointments", "appointment_type"),
    ("billing", "payment_status"),
    ("billing", "payment_method"),
)

# Raw columns whose value shapes reveal mixed formats.
FORMAT_COLUMNS = (
    ("appointments", "clinic_id"),
    ("appointments", "scheduled_date"),
    ("appointments", "scheduled_time"),
    ("patients", "birth_date"),
    ("billing", "billing_date"),
    ("billing", "total_amount"),
    ("appointment_treatments", "actual_price"),
)

# The nine relationships: child table, child column, parent table, parent column.
RELATIONSHIPS = (
    ("appointments", "clinic_id", "clinics", "clinic_id"),
    ("appointments", "doctor_id", "doctors", "doctor_id"),
    ("appointments", "patient_id", "patients", "patient_id"),
    ("appointment_treatments", "appointment_id", "appointments", "appointment_id"),
    ("appointment_treatments", "treatment_code", "treatments_catalog", "treatment_code"),
    ("billing", "appointment_id", "appointments", "appointment_id"),
    ("billing", "patient_id", "patients", "patient_id"),
    ("patients", "primary_clinic_id", "clinics", "clinic_id"),
    ("doctors", "primary_clinic_id", "clinics", "clinic_id"),
)

# Layers reconciled by row count and money total, in lineage order.
RECONCILED_TABLES = (
    ("stg_billing", "total_amount"),
    ("int_billing", "total_amount"),
    ("fact_billing", "total_amount"),
    ("gold_financial_analytics", "total_amount"),
    ("stg_appointment_treatments", "actual_price"),
    ("int_appointment_treatments", "actual_price"),
    ("fact_appointment_treatments", "actual_price"),
    ("stg_appointments", None),
    ("int_appointments", None),
    ("dim_appointments", None),
    ("gold_medical_performance", None),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def stacked(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One (table_name, column_name, value) row per row and listed column, in one scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def profile_columns(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of every raw table: rows, NULLs, empty strings and exact ``N/A`` values."""
    parts = []
    for table, df in raw.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(df.columns):
            col = F.col(c)
            aggs += [
                count_where(col.isNull()).alias(f"n{i}"),
                count_where(col == "").alias(f"e{i}"),
                count_where(col == "N/A").alias(f"a{i}"),
            ]
        structs = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("__rows").alias("rows"),
                F.col(f"n{i}").alias("null_values"),
                F.col(f"e{i}").alias("empty_strings"),
                F.col(f"a{i}").alias("na_values"),
            )
            for i, c in enumerate(df.columns)
        ]
        parts.append(df.agg(*aggs).select(F.lit(table).alias("table_name"), F.inline(F.array(*structs))))
    return _union(parts)


def _by_table(columns: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for table, column in columns:
        out.setdefault(table, []).append(column)
    return out


def case_variants(raw: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]] = CASE_VARIANT_COLUMNS) -> DataFrame:
    """Values spelled several ways that differ only by case or padding.

    Spellings are counted per raw value first, so the second aggregation sees one row per
    distinct spelling however many rows carry it.
    """
    values = _union([stacked(raw[t], t, cols) for t, cols in _by_table(columns).items()])
    spellings = values.where(F.col("value").isNotNull()).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        spellings.groupBy("table_name", "column_name", trim_upper("value").alias("normal_form"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def format_census(raw: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]] = FORMAT_COLUMNS) -> DataFrame:
    """Row count per value shape (digits replaced by 9); NULL values form a NULL shape."""
    values = _union([stacked(raw[t], t, cols) for t, cols in _by_table(columns).items()])
    return values.groupBy("table_name", "column_name", value_shape("value").alias("shape")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def relationship_orphans(staged: Mapping[str, DataFrame]) -> DataFrame:
    """For each relationship, child rows whose key finds no parent, and child rows with a
    NULL key.  Child rows are counted per key before they meet the parents, so a key that a
    large part of them share is one row by then."""
    parts = []
    for child, child_col, parent, parent_col in RELATIONSHIPS:
        keys = staged[f"stg_{parent}"].select(F.col(parent_col).alias("key")).distinct().withColumn("found", F.lit(True))
        rows = staged[f"stg_{child}"].groupBy(F.col(child_col).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            rows.join(keys, "key", "left").agg(
                F.coalesce(F.sum(F.expr("if(key is not null and found is null, n, 0)")), F.lit(0)).cast("long").alias("orphan_rows"),
                F.coalesce(F.sum(F.expr("if(key is null, n, 0)")), F.lit(0)).cast("long").alias("null_keys"),
            ).select(
                F.lit(f"{child}.{child_col}").alias("child"),
                F.lit(parent).alias("parent"),
                "orphan_rows",
                "null_keys",
            )
        )
    return _union(parts)


def _violations(check: str, key: Column, value: Column, df: DataFrame) -> DataFrame:
    return (
        df.select(key.alias("key_value"), value.alias("value"))
        .where(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.countDistinct("value").alias("distinct_values"))
        .where(F.col("distinct_values") >= 2)
        .select(F.lit(check).alias("check"), "key_value", "distinct_values")
    )


def dependency_violations(raw_appointments: DataFrame, raw_billing: DataFrame) -> DataFrame:
    """Keys mapping to several values where normal form assumes one, for each dropped copy:
    the doctor's specialty and the clinic's city on appointments, and the invoice's patient.

    The distinct count is planned as an aggregation on (key, value) first, so a key holding
    many rows (the triage doctor) is spread over tasks before it is counted.
    """
    return _union(
        [
            _violations(
                "appointments.doctor_id -> doctor_specialty",
                F.col("doctor_id"),
                trim_upper("doctor_specialty"),
                raw_appointments,
            ),
            _violations(
                "appointments.clinic_id -> clinic_city",
                repaired_clinic_key("clinic_id"),
                trim_upper("clinic_city"),
                raw_appointments,
            ),
            _violations(
                "billing.appointment_id -> patient_id",
                F.col("appointment_id"),
                F.col("patient_id"),
                raw_billing,
            ),
        ]
    )


def billing_coverage(stg_appointments: DataFrame, stg_billing: DataFrame) -> DataFrame:
    """Share of appointment rows that at least one invoice refers to, by status."""
    invoiced_ids = stg_billing.select("appointment_id").distinct().withColumn("invoiced", F.lit(True))
    return (
        stg_appointments.select("appointment_id", "status")
        .join(invoiced_ids, "appointment_id", "left")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("appointments"), count_where(F.col("invoiced")).alias("invoiced"))
        .select(
            "status",
            "appointments",
            "invoiced",
            rounded_percentage(F.col("invoiced"), F.col("appointments")).alias("invoiced_pct"),
        )
    )


def reconcile_layers(models: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and money totals per table along each lineage chain, to show fan-out."""
    parts = []
    for table, amount in RECONCILED_TABLES:
        total = F.sum(amount).cast(MONEY_TOTAL) if amount else F.lit(None).cast(MONEY_TOTAL)
        parts.append(
            models[table].agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                total.alias("amount_total"),
            )
        )
    return _union(parts)
