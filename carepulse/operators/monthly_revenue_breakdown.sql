-- Revenue, insured revenue and copay revenue per year, month and clinic name.
SELECT year, month, clinic_name,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(insurance_amount) AS DECIMAL(20,2)) AS insurance_revenue,
       CAST(sum(copay_amount) AS DECIMAL(20,2)) AS copay_revenue
FROM gold_financial_analytics
GROUP BY year, month, clinic_name
ORDER BY year NULLS LAST, month NULLS LAST, clinic_name NULLS LAST
