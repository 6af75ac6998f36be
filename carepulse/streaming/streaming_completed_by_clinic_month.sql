-- Once every row has arrived, the running counts equal the batch report.
SELECT year, month, clinic_name, CAST(count(appointment_id) AS BIGINT) AS completed_appointments
FROM gold_medical_performance
WHERE lower(status) = 'completed'
GROUP BY year, month, clinic_name
