"""Setting aside rows that would stop a build or give an entity two versions.

The rows of each extract are sorted into two stored tables: accepted rows, in the layout that the
loader writes, so that a warehouse builds from them, and rows set aside, with all their columns and
the first of these reasons that applies:

* ``malformed``: staging cannot read one of its values,
* ``no_key``: it has no key,
* ``repeat``: it equals another row in every column; one of them is spared,
* ``conflict``: another row that is left has the same key, and nothing tells which is right.

A row that staging can read and whose key no other row has is accepted at once, and only the rows in
doubt are compared with each other.  Of these, equal rows are counted, and only keys that several
different rows share are joined back, so a row or key that makes up much of an extract never gathers
in one place.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.cleaning import MONEY, is_malformed
from carepulse.operators.joins import bounded_broadcast
from carepulse.plans.loading import raw_table_path
from carepulse.sources.tables import read_table, stored

# Each extract's key, and how staging reads the columns that are more than text.
RULES: dict[str, tuple[str, dict[str, str]]] = {
    "clinics": ("clinic_id", {"opened_date": "date", "is_active": "boolean"}),
    "doctors": ("doctor_id", {"hire_date": "date", "is_active": "boolean"}),
    "patients": ("patient_id", {"birth_date": "mixed date", "registration_date": "date"}),
    "treatments_catalog": ("treatment_code", {"base_price": MONEY, "duration_minutes": "int", "is_active": "boolean"}),
    "appointments": ("appointment_id", {"scheduled_date": "mixed date", "scheduled_time": "time"}),
    "appointment_treatments": ("id", {"id": "int", "actual_price": MONEY}),
    "billing": ("billing_id", {"total_amount": MONEY, "insurance_covered": MONEY, "patient_copay": MONEY, "billing_date": "date"}),
}

# Extracts sorted at the same time.
CONCURRENT_EXTRACTS = 4
# Copies of a row that one task writes.
COPIES = 100_000


def _key_and_fault(name: str) -> tuple[Column, Column]:
    """The key of ``row`` as it is staged, and what makes the row unfit by itself, or NULL."""
    key, kinds = RULES[name]
    as_staged = F.col(f"row.{key}").try_cast(kinds[key]) if key in kinds else F.col(f"row.{key}")
    malformed = reduce(lambda a, b: a | b, (is_malformed(f"row.{c}", kind) for c, kind in kinds.items()))
    return as_staged, F.when(malformed, "malformed").when(as_staged.isNull(), "no_key")


def by_doubt(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows of an extract that are fit and alone with their key, and all others."""
    as_staged, unfit = _key_and_fault(name)
    given = raw.select(F.struct(*raw.columns).alias("row")).withColumn("key", as_staged)
    shared = given.where("key is not null").groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.lit(True).alias("shared"))
    marked = given.join(bounded_broadcast(stored(shared, "quarantine")), "key", "left")
    doubtful = unfit.isNotNull() | F.col("shared").isNotNull()
    return marked.where(~doubtful).select("row.*"), marked.where(doubtful).select("row.*")


def sorted_rows(raw: DataFrame, name: str) -> DataFrame:
    """(row, reason): every row of an extract, with the reason to set it aside or NULL."""
    as_staged, unfit = _key_and_fault(name)
    given = raw.select(F.struct(*raw.columns).alias("row")).withColumn("hash", F.xxhash64("row"))
    # Only rows whose hash is not their own are sent to each other and compared whole.
    alike = bounded_broadcast(stored(given.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "quarantine"))
    copies = given.join(alike, "hash", "left_semi").groupBy("row").agg(F.count("*").alias("copies"))
    counted = given.join(alike, "hash", "left_anti").select("row", F.lit(1).cast("long").alias("copies")).unionByName(copies)
    counted = stored(counted.select("row", "copies", as_staged.alias("key"), unfit.alias("unfit")), "quarantine")
    shared = counted.where("unfit is null").groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key", F.lit("conflict").alias("conflict"))
    shared = bounded_broadcast(stored(shared, "quarantine"))
    judged = counted.join(shared, "key", "left").select("row", "copies", F.coalesce("unfit", "conflict").alias("reason"), F.coalesce("unfit", F.lit("repeat")).alias("others"))
    # One row of each set keeps its reason; the others follow, dealt out where they are very many.
    others = judged.where("copies > 1").selectExpr("row", "others reason", "copies - 1 n", f"explode(sequence(0, (copies - 2) div {COPIES})) share")
    others = others.repartition("share", F.xxhash64("row")).selectExpr("row", "reason", f"explode(array_repeat(0, cast(least({COPIES}, n - share * {COPIES}) as int))) copy")
    return judged.select("row", "reason").unionByName(others.select("row", "reason"))


def quarantine_extracts(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Sort the rows of the extracts; returns table_name, row_key, reason and the number of rows set aside.

    Accepted rows are stored under ``<out_dir>/accepted`` as raw tables, the others under
    ``<out_dir>/set_aside`` with their reason.  Both together are exactly the extracts.
    """

    def sort(name: str) -> DataFrame:
        clear, doubtful = by_doubt(raw[name], name)
        rows = sorted_rows(stored(doubtful, "quarantine"), name)
        accepted = clear.unionByName(rows.where("reason is null").select("row.*"))
        accepted.write.mode("overwrite").parquet(raw_table_path(f"{out_dir}/accepted", name))
        path = raw_table_path(f"{out_dir}/set_aside", name)
        reason = reason_column(raw[name])
        aside = rows.where("reason is not null").select("row.*", F.col("reason").alias(reason))
        aside.write.mode("overwrite").parquet(path)
        aside = read_table(raw[name].sparkSession, path, aside.schema).groupBy(F.col(RULES[name][0]).alias("row_key"), F.col(reason).alias("reason"))
        return aside.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "row_key", "reason", "rows")

    with ThreadPoolExecutor(max_workers=CONCURRENT_EXTRACTS) as pool:
        return reduce(DataFrame.unionByName, pool.map(sort, raw))


def reason_column(raw: DataFrame) -> str:
    """``reason``, or ``reason_``... in an extract that has such a column itself."""
    name = "reason"
    while name in raw.columns:
        name += "_"
    return name
