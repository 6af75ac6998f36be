-- Revenue per clinic id and first day of the month.
SELECT clinic_id, CAST(date_trunc('month', date_id) AS DATE) AS month,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM fact_billing
GROUP BY clinic_id, CAST(date_trunc('month', date_id) AS DATE)
