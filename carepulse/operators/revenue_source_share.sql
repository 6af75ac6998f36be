-- Insured versus direct revenue, each with its share of all revenue.
WITH by_source AS (
    SELECT revenue_source,
           sum(total_amount) AS total_revenue,
           count(billing_id) AS num_invoices
    FROM gold_financial_analytics
    GROUP BY revenue_source
), scaled AS (
    SELECT *,
           CAST(total_revenue * 10000 AS HUGEINT) AS a,
           CAST(sum(total_revenue) OVER () * 100 AS HUGEINT) AS b
    FROM by_source
)
SELECT revenue_source,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(num_invoices AS BIGINT) AS num_invoices,
       CASE WHEN b = 0 OR b IS NULL OR a IS NULL THEN NULL
            ELSE sign(a) * sign(b) * CAST((200 * abs(a) + abs(b)) // (2 * abs(b)) AS DOUBLE) / 100 END AS pct
FROM scaled
