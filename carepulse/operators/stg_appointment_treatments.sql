-- Staged treatment lines: integer line id, decimal price.
SELECT CAST(id AS INTEGER) AS appointment_treatment_id,
       appointment_id,
       treatment_code,
       CAST(actual_price AS DECIMAL(10,2)) AS actual_price
FROM appointment_treatments
