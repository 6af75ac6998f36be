-- Staged patients: the text \N is NULL; birth dates day first or ISO.
SELECT patient_id,
       trim(first_name, __TRIM_CHARS__) AS first_name,
       trim(last_name, __TRIM_CHARS__) AS last_name,
       CASE WHEN birth_date LIKE '%/%'
            THEN CAST(strptime(trim(birth_date, __TRIM_CHARS__), '%d/%m/%Y') AS DATE)
            ELSE CAST(birth_date AS DATE) END AS birth_date,
       trim(gender, __TRIM_CHARS__) AS gender,
       upper(trim(city, __TRIM_CHARS__)) AS city,
       trim(phone, __TRIM_CHARS__) AS phone,
       lower(trim(email, __TRIM_CHARS__)) AS email,
       trim(insurance_company, __TRIM_CHARS__) AS insurance_company,
       trim(insurance_number, __TRIM_CHARS__) AS insurance_number,
       CAST(registration_date AS DATE) AS registration_date,
       primary_clinic_id
FROM (
    SELECT NULLIF(patient_id, '\N') AS patient_id,
           NULLIF(first_name, '\N') AS first_name,
           NULLIF(last_name, '\N') AS last_name,
           NULLIF(birth_date, '\N') AS birth_date,
           NULLIF(gender, '\N') AS gender,
           NULLIF(city, '\N') AS city,
           NULLIF(phone, '\N') AS phone,
           NULLIF(email, '\N') AS email,
           NULLIF(insurance_company, '\N') AS insurance_company,
           NULLIF(insurance_number, '\N') AS insurance_number,
           NULLIF(registration_date, '\N') AS registration_date,
           NULLIF(primary_clinic_id, '\N') AS primary_clinic_id
    FROM patients
) AS raw_patients
