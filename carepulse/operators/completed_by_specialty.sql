-- Completed appointments per doctor specialty.
SELECT doctor_specialty, CAST(count(*) AS BIGINT) AS total_appointments
FROM gold_medical_performance
WHERE lower(status) = 'completed'
GROUP BY doctor_specialty
ORDER BY total_appointments DESC
