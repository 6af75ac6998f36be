SELECT treatment_code, treatment_name, specialty, base_price, duration_minutes
FROM int_treatments_catalog
WHERE is_active
