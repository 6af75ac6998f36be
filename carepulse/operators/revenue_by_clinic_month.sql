-- Revenue per clinic name, year and month of the appointment.
SELECT clinic_name, year, month, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM gold_financial_analytics
GROUP BY clinic_name, year, month
ORDER BY year NULLS FIRST, month NULLS FIRST, revenue DESC NULLS LAST
