-- Row count per value shape, every ASCII digit written as 9.
WITH raw_patients AS (SELECT NULLIF(COLUMNS(*), '\N') FROM patients),
cells AS (
    SELECT 'appointments' AS table_name, 'clinic_id' AS column_name, clinic_id AS value FROM appointments
    UNION ALL SELECT 'appointments', 'scheduled_date', scheduled_date FROM appointments
    UNION ALL SELECT 'appointments', 'scheduled_time', scheduled_time FROM appointments
    UNION ALL SELECT 'patients', 'birth_date', birth_date FROM raw_patients
    UNION ALL SELECT 'billing', 'billing_date', billing_date FROM billing
    UNION ALL SELECT 'billing', 'total_amount', total_amount FROM billing
    UNION ALL SELECT 'appointment_treatments', 'actual_price', actual_price FROM appointment_treatments
)
SELECT table_name, column_name, regexp_replace(value, '[0-9]', '9', 'g') AS shape, CAST(count(*) AS BIGINT) AS rows
FROM cells
GROUP BY table_name, column_name, regexp_replace(value, '[0-9]', '9', 'g')
