"""Grouping patient records that probably belong to one person.

Two patient ids are linked when any of their rows share a non-empty email (as staged) or a
non-empty phone.  Clusters are the connected components of these links, however long the
chain.

Every patient id is linked to the smallest id that has the same contact, never to all of them,
so a contact shared by a huge number of records adds one link per record instead of one per
pair.  Tables that meet in a join are stored before it, which lets adaptive execution split a
contact or cluster that very many records share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.components import connected_components
from carepulse.sources.tables import stored

def contact_edges(stg_patients: DataFrame) -> DataFrame:
    """Distinct (patient_id, contact) pairs; contacts are tagged by kind so that an email
    and a phone with the same text never meet."""
    email = F.col("email")
    phone = F.col("phone")
    rows = stg_patients.where(F.col("patient_id").isNotNull())
    emails = rows.where(email.isNotNull() & (email != "")).select(
        "patient_id", F.concat(F.lit("email:"), email).alias("contact")
    )
    phones = rows.where(phone.isNotNull() & (phone != "")).select(
        "patient_id", F.concat(F.lit("phone:"), phone).alias("contact")
    )
    return emails.unionByName(phones).distinct()


def patient_identity_clusters(stg_patients: DataFrame) -> DataFrame:
    """Patient ids in components of two or more ids, with the component's smallest id and
    its number of ids."""
    edges = stored(contact_edges(stg_patients), "contacts")
    first = stored(edges.groupBy("contact").agg(F.min("patient_id").alias("first_id")), "first-by-contact")
    members = stored(connected_components(edges.join(first, "contact").select("patient_id", "first_id")), "clusters")
    sizes = stored(members.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster-sizes")
    return members.join(sizes, "component").select(F.col("id").alias("patient_id"), F.col("component").alias("cluster_id"), "cluster_size")


def patient_duplicates_report(stg_patients: DataFrame, stg_appointments: DataFrame) -> DataFrame:
    """Per cluster of patient records that are probably one person: its size, the first
    registration date over its records, the appointment rows booked under any of its ids and
    how many of its ids carry appointments.

    Appointments are counted per patient id first and then summed per cluster, so a patient
    with very many visits is one row by the time it meets the cluster table.
    """
    clusters = patient_identity_clusters(stg_patients)
    registered = stg_patients.groupBy("patient_id").agg(F.min("registration_date").alias("registration_date"))
    visits = (
        stg_appointments.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("appointments"))
    )
    return (
        clusters.join(registered, "patient_id", "left")
        .join(visits, "patient_id", "left")
        .groupBy("cluster_id", "cluster_size")
        .agg(
            F.min("registration_date").alias("first_registration_date"),
            F.coalesce(F.sum("appointments"), F.lit(0)).cast("long").alias("appointments"),
            F.count("appointments").alias("ids_with_appointments"),
        )
    )
