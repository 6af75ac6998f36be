-- Once every invoice has arrived, the running totals equal the batch report.
SELECT clinic_name, year, month, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM gold_financial_analytics
GROUP BY clinic_name, year, month
