-- Staged appointments: clinic keys repaired, mixed dates and times read, enums lower case.
SELECT appointment_id,
       patient_id,
       doctor_id,
       CASE WHEN starts_with(clinic_id, 'CLIN-') THEN clinic_id
            ELSE 'CLIN-' || lpad(regexp_extract(clinic_id, '[0-9]+', 0), 3, '0') END AS clinic_id,
       CASE WHEN scheduled_date LIKE '%/%'
            THEN CAST(strptime(trim(scheduled_date, __TRIM_CHARS__), '%d/%m/%Y') AS DATE)
            ELSE CAST(scheduled_date AS DATE) END AS scheduled_date,
       CAST(CAST(scheduled_time AS TIME) AS VARCHAR) AS scheduled_time,
       lower(trim(status, __TRIM_CHARS__)) AS status,
       lower(trim(appointment_type, __TRIM_CHARS__)) AS appointment_type
FROM appointments
