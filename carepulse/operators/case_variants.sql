-- Values spelled several ways that differ only by case or padding.
WITH raw_patients AS (SELECT NULLIF(COLUMNS(*), '\N') FROM patients),
cells AS (
    SELECT 'clinics' AS table_name, 'city' AS column_name, city AS value FROM clinics
    UNION ALL SELECT 'doctors', 'specialty', specialty FROM doctors
    UNION ALL SELECT 'doctors', 'contract_type', contract_type FROM doctors
    UNION ALL SELECT 'patients', 'city', city FROM raw_patients
    UNION ALL SELECT 'patients', 'gender', gender FROM raw_patients
    UNION ALL SELECT 'treatments_catalog', 'specialty', specialty FROM treatments_catalog
    UNION ALL SELECT 'appointments', 'status', status FROM appointments
    UNION ALL SELECT 'appointments', 'appointment_type', appointment_type FROM appointments
    UNION ALL SELECT 'billing', 'payment_status', payment_status FROM billing
    UNION ALL SELECT 'billing', 'payment_method', payment_method FROM billing
)
SELECT table_name, column_name, upper(trim(value, __TRIM_CHARS__)) AS normal_form,
       CAST(count(DISTINCT value) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS rows
FROM cells
WHERE value IS NOT NULL
GROUP BY table_name, column_name, upper(trim(value, __TRIM_CHARS__))
HAVING count(DISTINCT value) >= 2
