-- Insurance cover per clinic name.
WITH sums AS (
    SELECT clinic_name,
           sum(total_amount) AS total_revenue,
           sum(insurance_amount) AS insurance_revenue,
           sum(copay_amount) AS copay_revenue,
           count(*) FILTER (WHERE revenue_source = 'Insurance') AS insurance_invoices,
           count(*) FILTER (WHERE revenue_source = 'Direct') AS direct_invoices
    FROM gold_financial_analytics
    GROUP BY clinic_name
), scaled AS (
    SELECT *,
           CAST(insurance_revenue * 10000 AS HUGEINT) AS a,
           CAST(total_revenue * 100 AS HUGEINT) AS b
    FROM sums
)
SELECT clinic_name,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(insurance_revenue AS DECIMAL(20,2)) AS insurance_revenue,
       CAST(total_revenue - insurance_revenue - copay_revenue AS DECIMAL(20,2)) AS out_of_pocket,
       CASE WHEN b = 0 OR b IS NULL OR a IS NULL THEN NULL
            ELSE sign(a) * sign(b) * CAST((200 * abs(a) + abs(b)) // (2 * abs(b)) AS DOUBLE) / 100 END
           AS insurance_pct,
       CAST(insurance_invoices AS BIGINT) AS insurance_invoices,
       CAST(direct_invoices AS BIGINT) AS direct_invoices
FROM scaled
ORDER BY insurance_pct DESC NULLS LAST
