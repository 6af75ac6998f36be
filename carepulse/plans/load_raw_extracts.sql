-- Rows per extract of a load in which every extract is present.
SELECT 'clinics' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS loaded FROM clinics
UNION ALL
SELECT 'doctors' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS loaded FROM doctors
UNION ALL
SELECT 'patients' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS loaded FROM patients
UNION ALL
SELECT 'treatments_catalog' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS loaded FROM treatments_catalog
UNION ALL
SELECT 'appointments' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS loaded FROM appointments
UNION ALL
SELECT 'appointment_treatments' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS loaded FROM appointment_treatments
UNION ALL
SELECT 'billing' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS loaded FROM billing
