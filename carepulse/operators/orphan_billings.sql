-- Invoices without a clinic name, and all invoices.
SELECT CAST(count(*) FILTER (WHERE clinic_name IS NULL) AS BIGINT) AS orphan_invoices,
       CAST(count(*) AS BIGINT) AS total_invoices
FROM gold_financial_analytics
