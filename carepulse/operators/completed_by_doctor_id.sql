-- Completed appointments per doctor id.
SELECT doctor_id, CAST(count(*) AS BIGINT) AS completed_appointments
FROM stg_appointments
WHERE status = 'completed'
GROUP BY doctor_id
