-- Share of appointment rows that an invoice refers to, by status.
WITH agg AS (
    SELECT a.status,
           count(*) AS appointments,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stg_billing b WHERE b.appointment_id = a.appointment_id)) AS invoiced
    FROM stg_appointments a
    GROUP BY a.status
)
SELECT status, CAST(appointments AS BIGINT) AS appointments, CAST(invoiced AS BIGINT) AS invoiced,
       CAST((20000 * invoiced + appointments) // (2 * appointments) AS DOUBLE) / 100 AS invoiced_pct
FROM agg
