-- Revenue per clinic id and calendar month number, all years pooled.
SELECT clinic_id, CAST(month(date_id) AS BIGINT) AS month, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_billing
GROUP BY clinic_id, month(date_id)
