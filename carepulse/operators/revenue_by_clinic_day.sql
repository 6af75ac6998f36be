-- Revenue per clinic id and appointment day.
SELECT clinic_id, date_id, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM fact_billing
GROUP BY clinic_id, date_id
