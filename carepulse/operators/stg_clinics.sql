-- Staged clinics: trade name as given, city trimmed and upper case.
SELECT clinic_id,
       name AS clinic_name,
       upper(trim(city, __TRIM_CHARS__)) AS city,
       trim(director_name, __TRIM_CHARS__) AS director_name,
       CAST(opened_date AS DATE) AS opened_date,
       CAST(is_active AS BOOLEAN) AS is_active
FROM clinics
