-- Invoices paired with every completed appointment of the same doctor name, clinic name,
-- year and month (the plain many-to-many join).
WITH pairs AS (
    SELECT m.doctor_specialty, f.billing_id, f.total_amount
    FROM gold_financial_analytics f
    JOIN gold_medical_performance m
      ON f.doctor_name = m.doctor_name AND f.clinic_name = m.clinic_name
     AND f.year = m.year AND f.month = m.month
    WHERE lower(m.status) = 'completed'
), agg AS (
    SELECT doctor_specialty,
           count(DISTINCT billing_id) AS num_bills,
           CAST(sum(total_amount) * 100 AS HUGEINT) AS a,
           CAST(count(total_amount) * 100 AS HUGEINT) AS b,
           min(total_amount) AS min_cost,
           max(total_amount) AS max_cost,
           sum(total_amount) AS total_revenue
    FROM pairs
    GROUP BY doctor_specialty
)
SELECT doctor_specialty,
       CAST(num_bills AS BIGINT) AS num_bills,
       CASE WHEN b = 0 OR b IS NULL OR a IS NULL THEN NULL
            ELSE sign(a) * CAST((200 * abs(a) + abs(b)) // (2 * abs(b)) AS DOUBLE) / 100 END AS avg_cost_per_bill,
       CAST(min_cost AS DECIMAL(10,2)) AS min_cost,
       CAST(max_cost AS DECIMAL(10,2)) AS max_cost,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue
FROM agg
ORDER BY avg_cost_per_bill DESC NULLS LAST
