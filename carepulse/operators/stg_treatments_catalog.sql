-- Staged treatment catalogue, inactive treatments included.
SELECT treatment_code,
       trim(treatment_name, __TRIM_CHARS__) AS treatment_name,
       upper(trim(specialty, __TRIM_CHARS__)) AS specialty,
       CAST(base_price AS DECIMAL(10,2)) AS base_price,
       CAST(duration_minutes AS INTEGER) AS duration_minutes,
       CAST(is_active AS BOOLEAN) AS is_active
FROM treatments_catalog
