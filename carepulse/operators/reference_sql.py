"""Plain-SQL statements of what each model and report computes, for checking results.

Every ``<name>.sql`` file beside the operators states one model or report in DuckDB SQL
over the raw extracts registered as views under their own names.  ``reference_sql(name)``
returns a self-contained statement: the models it may read are prepended as common table
expressions.  Tests run these statements with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent

# Statements of jobs that live outside the operators, each beside its own code.
SQL_DIRS = (SQL_DIR, SQL_DIR.parent / "plans", SQL_DIR.parent / "streaming")

# Models in dependency order; each may read the raw views and the models before it.
MODEL_ORDER = (
    "stg_clinics",
    "stg_doctors",
    "stg_patients",
    "stg_treatments_catalog",
    "stg_appointments",
    "stg_appointment_treatments",
    "stg_billing",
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
    "dim_date",
    "dim_appointments",
    "fact_billing",
    "fact_appointment_treatments",
    "gold_financial_analytics",
    "gold_medical_performance",
    "gold_appointment_treatments",
)

# What staging trims, stated apart from its code: the code points of the Unicode space separators.
SPACES = (32, 160, 5760, *range(8192, 8203), 8239, 8287, 12288)
TRIM_CHARS_SQL = " || ".join(f"chr({code})" for code in SPACES)

# A daily batch stamps its tables with the start of its run day and counts ages at it.
DEFAULT_AS_OF_SQL = "current_date"
DEFAULT_RUN_TS_SQL = "CAST(current_date AS TIMESTAMP)"


def statement(name: str) -> str:
    """The SQL file ``<name>.sql`` as written."""
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(f"no SQL statement named {name!r}")


def reference_sql(
    name: str,
    as_of_sql: str = DEFAULT_AS_OF_SQL,
    run_ts_sql: str = DEFAULT_RUN_TS_SQL,
) -> str:
    """A self-contained DuckDB statement for the model or report ``name``."""
    body = statement(name)
    upstream = MODEL_ORDER[: MODEL_ORDER.index(name)] if name in MODEL_ORDER else MODEL_ORDER
    ctes = ",\n".join(f"{m} AS (\n{statement(m).strip()}\n)" for m in upstream)
    lines = body.strip().splitlines()
    comments = [line for line in lines if line.startswith("--")]
    query = "\n".join(line for line in lines if not line.startswith("--"))
    if ctes and query.upper().startswith("WITH "):
        # The statement's own common table expressions follow the models'.
        text = f"WITH {ctes},\n{query[len('WITH '):]}"
    else:
        text = (f"WITH {ctes}\n" if ctes else "") + query
    text = "\n".join(comments + [text]) + "\n"
    return (
        text.replace("__TRIM_CHARS__", f"({TRIM_CHARS_SQL})")
        .replace("__AS_OF__", as_of_sql)
        .replace("__RUN_TS__", run_ts_sql)
    )
