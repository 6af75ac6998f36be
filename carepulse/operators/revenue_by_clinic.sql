-- Revenue, insurance, copay and invoices per clinic name.
SELECT clinic_name,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(insurance_amount) AS DECIMAL(20,2)) AS total_insurance,
       CAST(sum(copay_amount) AS DECIMAL(20,2)) AS total_copay,
       CAST(count(billing_id) AS BIGINT) AS total_invoices
FROM gold_financial_analytics
GROUP BY clinic_name
ORDER BY total_revenue DESC NULLS LAST
