-- The ten doctor and clinic name pairs with the highest invoiced revenue.
WITH agg AS (
    SELECT doctor_name, clinic_name,
           count(billing_id) AS num_invoices,
           sum(total_amount) AS total,
           count(total_amount) AS priced,
           sum(insurance_amount) AS insurance
    FROM gold_financial_analytics
    GROUP BY doctor_name, clinic_name
)
SELECT doctor_name,
       clinic_name,
       CAST(num_invoices AS BIGINT) AS num_invoices,
       CAST(total AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN priced = 0 OR total IS NULL THEN NULL
            ELSE sign(total) * CAST((200 * abs(CAST(total * 100 AS HUGEINT)) + 100 * priced)
                                    // (200 * priced) AS DOUBLE) / 100 END AS avg_revenue_per_invoice,
       CAST(insurance AS DECIMAL(20,2)) AS total_insurance_billed
FROM agg
ORDER BY total_revenue DESC NULLS LAST, doctor_name ASC NULLS LAST, clinic_name ASC NULLS LAST
LIMIT 10
