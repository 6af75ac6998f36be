-- Appointments without a year.
SELECT CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS orphan_appointments
FROM gold_medical_performance
