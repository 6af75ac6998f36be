-- The five active treatment names with the highest billed line total.
SELECT d.treatment_name, CAST(sum(f.actual_price) AS DECIMAL(20,2)) AS total_billing
FROM fact_appointment_treatments f
JOIN dim_treatment d ON f.treatment_code = d.treatment_code
GROUP BY d.treatment_name
ORDER BY total_billing DESC NULLS LAST, d.treatment_name ASC NULLS LAST
LIMIT 5
