-- Entity keys occurring in two or more rows of their staged table.
SELECT table_name, key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM (
    SELECT 'stg_clinics' AS table_name, clinic_id AS key_value FROM stg_clinics
    UNION ALL SELECT 'stg_doctors', doctor_id FROM stg_doctors
    UNION ALL SELECT 'stg_patients', patient_id FROM stg_patients
    UNION ALL SELECT 'stg_treatments_catalog', treatment_code FROM stg_treatments_catalog
    UNION ALL SELECT 'stg_appointments', appointment_id FROM stg_appointments
    UNION ALL SELECT 'stg_appointment_treatments', CAST(appointment_treatment_id AS VARCHAR) FROM stg_appointment_treatments
    UNION ALL SELECT 'stg_billing', billing_id FROM stg_billing
) AS keys
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1
