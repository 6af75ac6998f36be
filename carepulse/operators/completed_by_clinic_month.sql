-- Completed appointments per year, month and clinic name.
SELECT year, month, clinic_name, CAST(count(appointment_id) AS BIGINT) AS completed_appointments
FROM gold_medical_performance
WHERE lower(status) = 'completed'
GROUP BY year, month, clinic_name
ORDER BY year NULLS LAST, month NULLS LAST, completed_appointments DESC
