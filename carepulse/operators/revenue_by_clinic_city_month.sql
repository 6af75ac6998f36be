-- Revenue and invoices per clinic city, year and month of the appointment.
SELECT clinic_city, year, month,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(count(billing_id) AS BIGINT) AS invoices
FROM gold_financial_analytics
GROUP BY clinic_city, year, month
ORDER BY year NULLS LAST, month NULLS LAST, revenue DESC NULLS LAST
