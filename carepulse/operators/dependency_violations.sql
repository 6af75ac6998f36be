-- Keys mapping to several values where normal form assumes one.
SELECT 'appointments.doctor_id -> doctor_specialty' AS "check", doctor_id AS key_value,
       CAST(count(DISTINCT upper(trim(doctor_specialty, __TRIM_CHARS__))) AS BIGINT) AS distinct_values
FROM appointments WHERE doctor_id IS NOT NULL
GROUP BY doctor_id HAVING count(DISTINCT upper(trim(doctor_specialty, __TRIM_CHARS__))) >= 2
UNION ALL
SELECT 'appointments.clinic_id -> clinic_city', key_value, CAST(count(DISTINCT city) AS BIGINT)
FROM (
    SELECT CASE WHEN starts_with(clinic_id, 'CLIN-') THEN clinic_id
                ELSE 'CLIN-' || lpad(regexp_extract(clinic_id, '[0-9]+', 0), 3, '0') END AS key_value,
           upper(trim(clinic_city, __TRIM_CHARS__)) AS city
    FROM appointments
) AS repaired
WHERE key_value IS NOT NULL
GROUP BY key_value HAVING count(DISTINCT city) >= 2
UNION ALL
SELECT 'billing.appointment_id -> patient_id', appointment_id, CAST(count(DISTINCT patient_id) AS BIGINT)
FROM billing WHERE appointment_id IS NOT NULL
GROUP BY appointment_id HAVING count(DISTINCT patient_id) >= 2
