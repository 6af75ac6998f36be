"""The warehouse's 24 models and the full-refresh build.

``Warehouse`` resolves any model by name, building it lazily from its inputs, so a report
asks for ``gold_financial_analytics`` and gets one Catalyst plan from the raw extracts to
the wide table.  ``build_warehouse`` materialises the models layer by layer: it stores the
normalised tables, builds the star schema from those stored tables, then the gold tables
from the stored star schema, so each layer is read back from Parquet instead of being
recomputed, and lineage is cut at every layer.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carepulse.operators import entities, gold, staging, star
from carepulse.sources.extracts import read_extracts
from carepulse.sources.tables import read_table, replace_table

# Every model and its layer, in build order.
MODEL_LAYERS = {
    "stg_clinics": "staging",
    "stg_doctors": "staging",
    "stg_patients": "staging",
    "stg_treatments_catalog": "staging",
    "stg_appointments": "staging",
    "stg_appointment_treatments": "staging",
    "stg_billing": "staging",
    "int_clinics": "intermediate",
    "int_doctors": "intermediate",
    "int_patients": "intermediate",
    "int_treatments_catalog": "intermediate",
    "int_appointments": "intermediate",
    "int_appointment_treatments": "intermediate",
    "int_billing": "intermediate",
    "dim_clinic": "marts",
    "dim_doctor": "marts",
    "dim_patient": "marts",
    "dim_treatment": "marts",
    "dim_date": "marts",
    "dim_appointments": "marts",
    "fact_billing": "marts",
    "fact_appointment_treatments": "marts",
    "gold_financial_analytics": "gold",
    "gold_medical_performance": "gold",
}
# A wide table on top of the models: built, stored and refreshed with them, but not reported.
STORED_LAYERS = {**MODEL_LAYERS, "gold_appointment_treatments": "gold"}

# Storage layout.  Normalised tables and the patient dimension are stored per delivery, so a
# later delivery appends its own folder and a rerun replaces only that folder.  Tables keyed
# by appointment are stored by the period (year, month) of the appointment date, so readers
# of a month skip the other folders and a refresh rewrites only the periods it touches.
DELIVERY_COLUMN = "delivery"
BASE_DELIVERY = "base"
PERIOD_COLUMNS = gold.GOLD_PARTITION_COLUMNS
DELIVERY_TABLES = (
    "int_clinics",
    "int_doctors",
    "int_patients",
    "int_treatments_catalog",
    "int_appointments",
    "int_appointment_treatments",
    "int_billing",
    "dim_patient",
)
PERIOD_TABLES = (
    "dim_appointments",
    "fact_billing",
    "fact_appointment_treatments",
    "gold_financial_analytics",
    "gold_medical_performance",
    "gold_appointment_treatments",
)
PARTITIONING = {
    **{name: (DELIVERY_COLUMN,) for name in DELIVERY_TABLES},
    **{name: PERIOD_COLUMNS for name in PERIOD_TABLES},
}


def storage_frame(name: str, df: DataFrame, delivery: str = BASE_DELIVERY, by_period: bool = False) -> DataFrame:
    """A model with the partition columns of its storage layout added.

    Period-partitioned tables are rebalanced on their period first, so each period is
    written by a few right-sized tasks instead of a file per task and period.  Rows that are
    read from a table stored by period (``by_period``) lie together already and stay where they are.
    """
    if name in DELIVERY_TABLES:
        return df.withColumn(DELIVERY_COLUMN, F.lit(delivery))
    if name in PERIOD_TABLES:
        if name not in gold.GOLD_COLUMNS:
            parts = star.calendar_parts("date_id")
            df = df.withColumns({c: parts[c] for c in PERIOD_COLUMNS})
        return df if by_period else df.hint("rebalance", *PERIOD_COLUMNS)
    return df


def appointments_by_period(int_appointments: DataFrame, int_clinics: DataFrame, int_doctors: DataFrame) -> DataFrame:
    """``dim_appointments`` in the order of its storage layout.

    Appointments are rebalanced on their period before the labels of clinic and doctor widen them.
    """
    parts = star.calendar_parts("scheduled_date")
    dated = int_appointments.drop("patient_id").withColumns({c: parts[c] for c in PERIOD_COLUMNS})
    return star.dim_appointments(dated.hint("rebalance", *PERIOD_COLUMNS), int_clinics, int_doctors)


def model_view(name: str, stored: DataFrame) -> DataFrame:
    """A stored table with its storage-only columns removed and partition columns typed."""
    if name in gold.GOLD_COLUMNS:
        return stored.select(
            *[
                F.col(c).cast("long").alias(c) if c in PERIOD_COLUMNS else F.col(c)
                for c in gold.GOLD_COLUMNS[name]
            ]
        )
    hidden = {DELIVERY_COLUMN} if name in DELIVERY_TABLES else set(PERIOD_COLUMNS) if name in PERIOD_TABLES else set()
    return stored.select(*[c for c in stored.columns if c not in hidden])


# Tables of one layer written at the same time.  Small dimensions then share the cluster
# with the large facts instead of waiting for them.
CONCURRENT_WRITES = 4

BUILD_REPORT_SCHEMA = StructType(
    [
        StructField("layer", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), True),
    ]
)


class Warehouse:
    """Lazily resolved models over raw extracts, optionally overlaid with stored tables.

    ``raw`` maps extract names to all-text DataFrames.  ``stored`` maps model names to
    DataFrames that replace the computed version (used when reading a built warehouse).
    ``as_of`` fixes the date ages are computed at and ``run_ts`` the ``_updated_at`` stamp;
    both default to the current date and time.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame] | None = None,
        as_of: dt.date | str | None = None,
        run_ts: dt.datetime | str | None = None,
        stored: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.raw = dict(raw or {})
        self.as_of = as_of
        self.run_ts = run_ts
        self._models: dict[str, DataFrame] = dict(stored or {})
        m = self.model
        self._builders: dict[str, Callable[[], DataFrame]] = {
            **{f"stg_{n}": (lambda n=n: staging.STAGING_JOBS[n](self.raw[n])) for n in staging.STAGING_JOBS},
            **{
                n: (lambda n=n: entities.normalise(n, m("stg_" + n[len("int_"):])))
                for n in entities.INTERMEDIATE_COLUMNS
            },
            "dim_clinic": lambda: star.dim_clinic(m("int_clinics")),
            "dim_doctor": lambda: star.dim_doctor(m("int_doctors")),
            "dim_patient": lambda: star.dim_patient(m("int_patients"), self.as_of),
            "dim_treatment": lambda: star.dim_treatment(m("int_treatments_catalog")),
            "dim_date": lambda: star.dim_date(m("int_appointments")),
            "dim_appointments": lambda: star.dim_appointments(
                m("int_appointments"), m("int_clinics"), m("int_doctors")
            ),
            "fact_billing": lambda: star.fact_billing(m("int_billing"), m("int_appointments")),
            "fact_appointment_treatments": lambda: star.fact_appointment_treatments(
                m("int_appointment_treatments"), m("int_appointments")
            ),
            "gold_financial_analytics": lambda: gold.gold_financial_analytics(
                m("fact_billing"), m("dim_clinic"), m("dim_doctor"), self.run_ts
            ),
            "gold_medical_performance": lambda: gold.gold_medical_performance(m("dim_appointments"), self.run_ts),
            "gold_appointment_treatments": lambda: gold.gold_appointment_treatments(
                m("fact_appointment_treatments"), m("dim_clinic"), m("dim_doctor"), m("dim_treatment"), self.run_ts
            ),
        }

    @classmethod
    def from_extracts(
        cls,
        spark: SparkSession,
        source: str,
        fmt: str = "parquet",
        as_of: dt.date | str | None = None,
        run_ts: dt.datetime | str | None = None,
    ) -> "Warehouse":
        """Models computed from the seven extracts under ``source``."""
        return cls(read_extracts(spark, source, fmt), as_of=as_of, run_ts=run_ts)

    @classmethod
    def from_stored(cls, spark: SparkSession, root: str, raw: Mapping[str, DataFrame] | None = None) -> "Warehouse":
        """Models read from a warehouse stored by ``build_warehouse`` under ``root``.

        Staging models are views over the raw tables, so they need ``raw``.
        """
        stored = {
            name: model_view(name, read_table(spark, table_path(root, name)))
            for name, layer in STORED_LAYERS.items()
            if layer != "staging"
        }
        return cls(raw, stored=stored)

    def model(self, name: str) -> DataFrame:
        if name not in self._models:
            if name not in self._builders:
                raise KeyError(f"unknown model {name!r}")
            self._models[name] = self._builders[name]()
        return self._models[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.model(name)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{STORED_LAYERS[name]}/{name}"


def _store(name: str, df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Replace the table at ``path``; return the stored model and its row count.

    The count is read from the written files' Parquet footers, so it costs no second pass
    over the data.  (Counting through a DataFrame observation would do the same during the
    write, but it leaves the session unable to run later ML jobs in this Spark version.)
    """
    # Gold tables are built from marts that are stored by the same periods.
    framed = storage_frame(name, df, by_period=name in gold.GOLD_COLUMNS or name == "dim_appointments")
    stored = model_view(name, replace_table(framed, path, PARTITIONING.get(name)))
    return stored, stored.count()


def build_warehouse(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    out_dir: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Full refresh of all 24 models from the raw extracts; returns rows per model.

    Staging models stay views; every other model is stored under ``out_dir`` as
    ``<layer>/<model>``, replacing the previous version, and later layers are built from the
    stored tables of earlier ones.  Normalised tables and the patient dimension are stored
    as the base delivery; appointment marts and gold are partitioned by year and month of
    the appointment, so ``refresh_warehouse`` can later merge deliveries.  A malformed
    value fails the build.  Rerunning with the same ``as_of`` and ``run_ts`` rewrites the
    same tables, so a stopped build is recovered by running it again.
    """
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    computed = Warehouse(raw, as_of=as_of, run_ts=run_ts)
    stored: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    for layer in ("intermediate", "marts", "gold"):
        # Each layer reads the stored tables of the layers before it; the tables of one
        # layer are independent, so their writes run as concurrent Spark jobs.
        current = computed if layer == "intermediate" else Warehouse(raw, as_of=as_of, run_ts=run_ts, stored=stored)
        names = [n for n, model_layer in STORED_LAYERS.items() if model_layer == layer]
        plans = {n: current.model(n) for n in names}
        if "dim_appointments" in plans:
            sources = ("int_appointments", "int_clinics", "int_doctors")
            plans["dim_appointments"] = appointments_by_period(*[current.model(n) for n in sources])
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            done = dict(zip(names, pool.map(lambda n: _store(n, plans[n], table_path(out_dir, n)), names)))
        for name in names:
            stored[name], counts[name] = done[name]
    for name, layer in MODEL_LAYERS.items():
        if layer == "staging":
            # A staging model has exactly the rows of its normalised table.
            counts[name] = counts["int_" + name[len("stg_"):]]
    rows = [(MODEL_LAYERS[n], n, counts[n]) for n in MODEL_LAYERS]
    return spark.createDataFrame(rows, BUILD_REPORT_SCHEMA)


def stored_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per model of a stored warehouse; staging models count as their normalised tables."""
    stored = Warehouse.from_stored(spark, root)
    counts = {name: stored.model(name).count() for name, layer in MODEL_LAYERS.items() if layer != "staging"}
    rows = [
        (layer, name, counts[name] if layer != "staging" else counts["int_" + name[len("stg_"):]])
        for name, layer in MODEL_LAYERS.items()
    ]
    return spark.createDataFrame(rows, BUILD_REPORT_SCHEMA)
