SELECT treatment_code, treatment_name, specialty, base_price, duration_minutes, is_active
FROM stg_treatments_catalog
