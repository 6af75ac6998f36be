-- The five treatment codes with the highest line revenue.
SELECT treatment_code, CAST(sum(actual_price) AS DECIMAL(20,2)) AS total_revenue
FROM fact_appointment_treatments
GROUP BY treatment_code
ORDER BY total_revenue DESC NULLS LAST, treatment_code ASC NULLS LAST
LIMIT 5
