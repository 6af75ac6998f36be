-- Completion rate per appointment type.
WITH agg AS (
    SELECT appointment_type,
           count(*) AS appointments,
           count(*) FILTER (WHERE lower(status) = 'completed') AS completed
    FROM gold_medical_performance
    GROUP BY appointment_type
)
SELECT appointment_type,
       CAST(appointments AS BIGINT) AS appointments,
       CAST(completed AS BIGINT) AS completed,
       CASE WHEN appointments = 0 THEN NULL
            ELSE CAST((20000 * completed + appointments) // (2 * appointments) AS DOUBLE) / 100 END
           AS completion_rate_pct
FROM agg
