"""carepulse: a Spark warehouse and reporting library for a network of medical clinics.

Raw extracts (clinics, doctors, patients, treatments, appointments, treatment lines and
invoices) are cleaned and typed, normalised, shaped into a star schema and wide gold tables,
and summarised into revenue, insurance, activity and data-quality reports.  Every step is a
Spark DataFrame job, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
