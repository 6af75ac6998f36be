-- The ten doctor names with the most completed appointments.
SELECT doctor_name, CAST(count(appointment_id) AS BIGINT) AS completed_count
FROM gold_medical_performance
WHERE lower(status) = 'completed'
GROUP BY doctor_name
ORDER BY completed_count DESC, doctor_name ASC NULLS LAST
LIMIT 10
