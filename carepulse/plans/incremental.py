"""Merging a new delivery of extracts into a built warehouse.

New and changed clinics, doctors and treatments are merged by key, see ``merge_masters``.  Beside
them a delivery holds new rows of the growing extracts: appointments, treatment lines, invoices
and patients (re-sent rows with a changed status included).  The warehouse keeps every
row, so after a refresh each model must equal a full rebuild over all deliveries; the
refresh gets there without rebuilding:

1. The delivery is staged and its normalised rows (and its patient-dimension rows) are
   written as the delivery's own partition.  A rerun of the same delivery replaces that
   partition, so refreshing twice never duplicates rows.
2. A new delivery adds rows to the appointment-keyed tables: those of its own appointments,
   lines and invoices, and those of earlier lines and invoices whose appointment it brings.
   They are appended to their periods (appointment year and month), in gold as well, and stored
   rows stay as they are.  Only an invoice that was in the NULL period for want of its
   appointment leaves it, so that period is written again.
3. A repeated delivery may bring other rows than before.  It changes the rows of the appointment
   ids that it names or named and no others.  Those are computed anew, and the periods that hold
   such rows before or after are written with dynamic partition overwrite: their other rows are
   taken over as they are stored, and every other period folder is left untouched.
4. The date dimension is re-derived from the appointment dates (one small aggregation).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carepulse.operators import entities, staging, star
from carepulse.operators.joins import bounded_broadcast
from carepulse.plans.warehouse import (
    DELIVERY_COLUMN,
    PARTITIONING,
    PERIOD_COLUMNS,
    Warehouse,
    appointments_by_period,
    model_view,
    storage_frame,
    table_path,
)
from carepulse.session import checkpoint_root, configure
from carepulse.sources.tables import TABLE_CODEC, read_table, stored

# Extracts that grow between deliveries, in the order they are merged.
GROWING_EXTRACTS = ("patients", "appointments", "appointment_treatments", "billing")

# Appointment-keyed tables with the gold table that follows each.
PERIOD_MARTS = {
    "dim_appointments": "gold_medical_performance",
    "fact_billing": "gold_financial_analytics",
    "fact_appointment_treatments": "gold_appointment_treatments",
}

# The normalised table whose rows each fact shows.
FACT_SOURCES = {"fact_billing": "int_billing", "fact_appointment_treatments": "int_appointment_treatments"}

# Master tables: their key, their dimension, and what other tables show of them (None: all of it).
MASTERS = {
    "clinics": ("clinic_id", "dim_clinic", ("clinic_name", "city")),
    "doctors": ("doctor_id", "dim_doctor", ("first_name", "last_name", "specialty")),
    "treatments_catalog": ("treatment_code", "dim_treatment", None),
}

# Largest key set (appointment ids of one delivery) broadcast to the stored tables.
KEY_SET_BROADCAST_MAX_ROWS = 2_000_000

REFRESH_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("action", StringType(), False),
        StructField("partitions_written", LongType(), False),
    ]
)


def _write_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("compression", TABLE_CODEC)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _append_periods(df: DataFrame, path: str) -> None:
    """Add ``df`` to a table stored by period; what is stored stays."""
    df.write.mode("append").option("compression", TABLE_CODEC).partitionBy(*PERIOD_COLUMNS).parquet(path)


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return model_view(name, read_table(spark, table_path(root, name)))


def _of_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose appointment id, which may be NULL, is among ``ids``."""
    return df.join(ids, df["appointment_id"].eqNullSafe(ids["named_id"]), how)


def _partition_filter(periods: list[tuple[int | None, int | None]]) -> Column:
    condition = F.lit(False)
    for year, month in periods:
        if year is None:
            condition = condition | (F.col("year").isNull() & F.col("month").isNull())
        else:
            condition = condition | ((F.col("year") == year) & (F.col("month") == month))
    return condition


def _dated_in(date_col: str, periods: list[tuple[int | None, int | None]]) -> Column:
    """Whether a date is in one of ``periods``: a look-up of its month, however many periods there are."""
    months = [12 * year + month for year, month in periods if year is not None]
    dated = (12 * F.year(date_col) + F.month(date_col)).isin(months)
    return dated | F.col(date_col).isNull() if UNDATED in periods else dated


def refresh_warehouse(
    spark: SparkSession,
    root: str,
    delivery: Mapping[str, DataFrame],
    delivery_id: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Merge ``delivery`` (raw DataFrames keyed by extract name) into the warehouse at
    ``root``; returns, per table, what was written and how many partitions."""
    configure(spark)
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    unknown = sorted(set(delivery) - set(GROWING_EXTRACTS) - set(MASTERS))
    if unknown:
        raise ValueError(f"not an extract: {', '.join(unknown)}")
    report = merge_masters(spark, root, {e: delivery[e] for e in MASTERS if e in delivery}, run_ts)
    present = [e for e in GROWING_EXTRACTS if e in delivery]
    if not present:
        return spark.createDataFrame(report, REFRESH_REPORT_SCHEMA)

    # A rerun may bring other rows than the run before it, whose appointments change as well.
    keyed = [f"int_{extract}" for extract in present if extract != "patients"]
    replaced = [_named_ids(_delivery_rows(spark, root, name, delivery_id)).checkpoint(eager=True) for name in keyed]

    # 1. Stage the delivery and write it as its own partition of each normalised table.
    for extract in present:
        int_name = f"int_{extract}"
        rows = entities.normalise(int_name, staging.STAGING_JOBS[extract](delivery[extract]))
        _write_partitions(storage_frame(int_name, rows, delivery_id), table_path(root, int_name), (DELIVERY_COLUMN,))
        report.append((int_name, "appended delivery", 1))
        if extract == "patients":
            patients = storage_frame("dim_patient", star.dim_patient(rows, as_of), delivery_id)
            _write_partitions(patients, table_path(root, "dim_patient"), (DELIVERY_COLUMN,))
            report.append(("dim_patient", "appended delivery", 1))

    base = {name: _stored(spark, root, name) for name in BASE_TABLES}
    if all(ids.isEmpty() for ids in replaced):
        # 2. Nothing of this delivery was stored before: add its rows.
        report += _add_delivery(spark, root, keyed, delivery_id, base, run_ts)
    else:
        # 3. Compute the rows of all appointments that the delivery names or named.
        named = replaced + [_named_ids(_delivery_rows(spark, root, name, delivery_id)) for name in keyed]
        ids = bounded_broadcast(
            reduce(DataFrame.unionByName, named).distinct().checkpoint(eager=True), KEY_SET_BROADCAST_MAX_ROWS
        )
        touched = {n: _of_ids(base[n], ids) for n in ("int_appointments", "int_appointment_treatments", "int_billing")}
        marts = Warehouse(stored={**base, **touched}, as_of=as_of, run_ts=run_ts)

        # Rewrite the periods that had or have such rows, then the same periods of gold.
        for name, gold_name in PERIOD_MARTS.items():
            periods = _rewrite_rows(spark, root, name, marts.model(name), ids)
            if periods:
                _rewrite_gold(spark, root, name, gold_name, base, periods, run_ts)
                report += [(name, "rewrote periods", len(periods)), (gold_name, "rewrote periods", len(periods))]

    # 4. The date dimension follows the appointment dates.
    star.dim_date(base["int_appointments"]).write.mode("overwrite").parquet(table_path(root, "dim_date"))
    report.append(("dim_date", "rebuilt", 1))
    return spark.createDataFrame(report, REFRESH_REPORT_SCHEMA)


def _add_delivery(
    spark: SparkSession, root: str, keyed: list[str], delivery_id: str, base: Mapping[str, DataFrame], run_ts
) -> list[tuple[str, str, int]]:
    """Add what a new delivery of the normalised tables ``keyed`` brings to marts and gold."""
    before, new = dict(base), {}
    for name in keyed:
        before[name] = _delivery_rows(spark, root, name, delivery_id, others=True)
        new[name] = _delivery_rows(spark, root, name, delivery_id)
    arrived = new.get("int_appointments")
    arrived_ids = _key_set(_named_ids(arrived)) if arrived is not None else None
    if facts := [new[name] for name in FACT_SOURCES.values() if name in new]:
        # The appointments of the delivered lines and invoices, whenever those arrived.
        ids = _key_set(reduce(DataFrame.unionByName, [_named_ids(f) for f in facts]).distinct())
        keys = base["int_appointments"].select("appointment_id", "patient_id", "doctor_id", "clinic_id", "scheduled_date")
        named = stored(_of_ids(keys, ids), "named-appointments")

    report: list[tuple[str, str, int]] = []
    for mart, gold_name in PERIOD_MARTS.items():
        added = []
        if mart == "dim_appointments":
            if arrived is not None:
                labelled = appointments_by_period(arrived, base["int_clinics"], base["int_doctors"])
                added.append(storage_frame(mart, labelled, by_period=True))
        else:
            source = FACT_SOURCES[mart]
            if source in new:
                added.append(Warehouse(stored={source: new[source], "int_appointments": named}).model(mart))
            if arrived is not None:
                # Earlier lines and invoices of an appointment that arrives, for the first time or again.
                met = _key_set(_named_ids(_of_ids(before[source], arrived_ids)).where("named_id IS NOT NULL"))
                if not met.isEmpty():
                    pair = {source: _of_ids(before[source], met), "int_appointments": _of_ids(arrived, met)}
                    added.append(Warehouse(stored=pair).model(mart))
                    known = _named_ids(_of_ids(before["int_appointments"], met))
                    waiting = _key_set(met.join(known, "named_id", "left_anti"))
                    if not waiting.isEmpty():
                        _drop_undated(spark, root, mart, waiting)
                        _rewrite_gold(spark, root, mart, gold_name, base, [UNDATED], run_ts)
                        report += [(mart, "rewrote periods", 1), (gold_name, "rewrote periods", 1)]
            added = [storage_frame(mart, reduce(DataFrame.unionByName, added))] if added else []
        if not added:
            continue
        rows = stored(added[0], "added-rows")
        periods = len(_periods(rows.select(*PERIOD_COLUMNS)))
        if periods:
            _append_periods(rows, table_path(root, mart))
            models = Warehouse(stored={**base, mart: model_view(mart, rows)}, run_ts=run_ts)
            _append_periods(storage_frame(gold_name, models.model(gold_name), by_period=True), table_path(root, gold_name))
            report += [(mart, "appended to periods", periods), (gold_name, "appended to periods", periods)]
    return report


def _drop_undated(spark: SparkSession, root: str, name: str, ids: DataFrame) -> None:
    """Take the rows of the appointments ``ids`` out of a mart's NULL period."""
    path = table_path(root, name)
    undated = read_table(spark, path).where(_partition_filter([UNDATED]))
    kept = model_view(name, _of_ids(undated, ids, "left_anti"))
    # The rows that stay are read from the table that they are written to.
    _replace_periods(stored(storage_frame(name, kept, by_period=True), "undated-rows"), path, [UNDATED])


def _rewrite_rows(spark: SparkSession, root: str, name: str, fresh: DataFrame, ids: DataFrame) -> list[tuple[int | None, int | None]]:
    """Put ``fresh`` in the place of a mart's rows of the appointments ``ids``; returns the periods
    written, whose other rows are taken over."""
    path = table_path(root, name)
    fresh = fresh.checkpoint(eager=True)
    before = read_table(spark, path)
    periods = _periods(_of_ids(before, ids).select(*PERIOD_COLUMNS).unionByName(_with_period(fresh)))
    if periods:
        kept = model_view(name, _of_ids(before.where(_partition_filter(periods)), ids, "left_anti"))
        # The rows that stay are read from the table that they are written to.
        framed = storage_frame(name, kept, by_period=True).unionByName(storage_frame(name, fresh)).checkpoint(eager=True)
        _replace_periods(framed, path, periods)
    return periods


def _gold_of_periods(spark: SparkSession, root: str, mart: str, gold_name: str, base: Mapping[str, DataFrame], periods, run_ts) -> DataFrame:
    """Some periods of a gold table as its stored mart has them now."""
    rows = model_view(mart, read_table(spark, table_path(root, mart)).where(_partition_filter(periods)))
    models = Warehouse(stored={**base, mart: rows}, run_ts=run_ts)
    return storage_frame(gold_name, models.model(gold_name), by_period=True)


def _rewrite_gold(spark: SparkSession, root: str, mart: str, gold_name: str, base: Mapping[str, DataFrame], periods, run_ts) -> None:
    """Build some periods of a gold table anew from its stored mart."""
    _replace_periods(_gold_of_periods(spark, root, mart, gold_name, base, periods, run_ts), table_path(root, gold_name), periods)


def merge_masters(
    spark: SparkSession, root: str, delivery: Mapping[str, DataFrame], run_ts: dt.datetime | str | None = None
) -> list[tuple[str, str, int]]:
    """Merge new and changed clinics, doctors and treatments; returns a report as a refresh does.

    Delivered rows replace stored ones with the same key, and all others stay.  Only periods that
    show a changed row are written again, in the labelled appointments and in the gold tables.
    Facts hold keys alone and stay as they are.  The master tables
    themselves come last, so a merge that was stopped finds its changes again when it is repeated,
    and one that is complete finds none.
    """
    merged: dict[str, DataFrame] = {}
    shown: dict[str, DataFrame] = {}
    written: list[str] = []
    checkpoint_root(spark)
    for extract, raw in delivery.items():
        key, dimension, labels = MASTERS[extract]
        name = f"int_{extract}"
        rows = entities.normalise(name, staging.STAGING_JOBS[extract](raw)).checkpoint(eager=True)
        before = _stored(spark, root, name)
        changed = rows.subtract(before).select(key).distinct().checkpoint(eager=True)
        if changed.isEmpty():
            continue
        table = before.join(changed, key, "left_anti").unionByName(rows.join(changed, key, "left_semi"))
        merged[name] = table.select(before.columns).checkpoint(eager=True)
        merged[dimension] = Warehouse(stored={name: merged[name]}).model(dimension)
        columns = [key, *(labels or [c for c in rows.columns if c != key])]
        relabelled = rows.select(columns).subtract(before.select(columns)).select(key).distinct().checkpoint(eager=True)
        if not relabelled.isEmpty():
            shown[key] = bounded_broadcast(relabelled.withColumn(f"changed_{key}", F.lit(True)))
        written += [name, dimension]
    base = {name: _stored(spark, root, name) for name in BASE_TABLES} | merged
    report: list[tuple[str, str, int]] = []

    for mart, gold_name in PERIOD_MARTS.items():
        path = table_path(root, mart)
        if mart == "dim_appointments":
            # It holds labels alone; the normalised appointments name their clinic and doctor.
            parts = star.calendar_parts("scheduled_date")
            rows = base["int_appointments"].withColumns({c: parts[c] for c in PERIOD_COLUMNS})
        else:
            rows = read_table(spark, path)
        keys = [key for key in shown if key in rows.columns]
        if not keys:
            continue
        # One pass finds the rows of all changed masters.  Keys are distinct, so no row is repeated.
        marked = reduce(lambda df, key: df.join(shown[key], key, "left"), keys, rows)
        periods = _periods(marked.where(" OR ".join(f"changed_{key}" for key in keys)).select(*PERIOD_COLUMNS))
        # All these periods have rows, so writing them leaves none of their earlier files.
        if mart == "dim_appointments":
            if periods:
                dated = base["int_appointments"].where(_dated_in("scheduled_date", periods))
                labelled = appointments_by_period(dated, base["int_clinics"], base["int_doctors"])
                _write_partitions(storage_frame(mart, labelled, by_period=True), path, PERIOD_COLUMNS)
            report.append((mart, "rewrote periods", len(periods)))
        if periods:
            gold_rows = _gold_of_periods(spark, root, mart, gold_name, base, periods, run_ts)
            _write_partitions(gold_rows, table_path(root, gold_name), PERIOD_COLUMNS)
            report.append((gold_name, "rewrote periods", len(periods)))
    for name in written:
        if name in PARTITIONING:
            _write_partitions(storage_frame(name, merged[name]), table_path(root, name), PARTITIONING[name])
        else:
            merged[name].write.mode("overwrite").parquet(table_path(root, name))
        report.append((name, "merged", 1))
    return report


# Tables a refresh reads as they are stored.
BASE_TABLES = (
    "int_clinics",
    "int_doctors",
    "int_patients",
    "int_treatments_catalog",
    "int_appointments",
    "int_appointment_treatments",
    "int_billing",
    "dim_clinic",
    "dim_doctor",
    "dim_patient",
    "dim_treatment",
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The period of rows without an appointment date.
UNDATED = (None, None)


def _replace_periods(framed: DataFrame, path: str, periods) -> None:
    """Overwrite the given periods of a period-partitioned table with ``framed``, which must not read it.

    Dynamic overwrite replaces the periods
    that have rows; a period left without rows (the NULL period once its orphans found
    their appointments) is overwritten with an empty file, since dynamic overwrite only
    touches periods it writes.
    """
    _write_partitions(framed, path, PERIOD_COLUMNS)
    produced = {(r[0], r[1]) for r in framed.select(*PERIOD_COLUMNS).distinct().collect()}
    data_columns = [c for c in framed.columns if c not in PERIOD_COLUMNS]
    for year, month in set(periods) - produced:
        folder = f"{path}/year={NULL_PARTITION if year is None else year}/month={NULL_PARTITION if month is None else month}"
        framed.select(*data_columns).limit(0).write.mode("overwrite").parquet(folder)


def _named_ids(df: DataFrame) -> DataFrame:
    return df.select(F.col("appointment_id").alias("named_id")).distinct()


def _key_set(ids: DataFrame) -> DataFrame:
    """``ids`` stored once, and broadcast unless there are too many."""
    return bounded_broadcast(stored(ids, "appointment-ids"), KEY_SET_BROADCAST_MAX_ROWS)


def _with_period(df: DataFrame) -> DataFrame:
    parts = star.calendar_parts("date_id")
    return df.select(*[parts[c].alias(c) for c in PERIOD_COLUMNS])


def _periods(rows: DataFrame) -> list[tuple[int | None, int | None]]:
    """The distinct periods of ``rows``: at most one per calendar month, so they are collected."""
    return [tuple(r) for r in rows.distinct().collect()]


def _delivery_rows(spark: SparkSession, root: str, name: str, delivery_id: str, others: bool = False) -> DataFrame:
    """The rows one delivery added to a normalised table (its partition only), or all ``others``."""
    own = F.col(DELIVERY_COLUMN) == delivery_id
    return model_view(name, read_table(spark, table_path(root, name)).where(~own if others else own))
