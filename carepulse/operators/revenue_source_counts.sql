-- Rows per revenue source.
SELECT revenue_source, CAST(count(*) AS BIGINT) AS rows FROM gold_financial_analytics GROUP BY revenue_source
