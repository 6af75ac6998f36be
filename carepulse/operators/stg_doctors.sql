-- Staged doctors: names trimmed, specialty upper case, contract type lower case.
SELECT doctor_id,
       trim(first_name, __TRIM_CHARS__) AS first_name,
       trim(last_name, __TRIM_CHARS__) AS last_name,
       upper(trim(specialty, __TRIM_CHARS__)) AS specialty,
       primary_clinic_id,
       lower(trim(contract_type, __TRIM_CHARS__)) AS contract_type,
       CAST(hire_date AS DATE) AS hire_date,
       CAST(is_active AS BOOLEAN) AS is_active
FROM doctors
