-- First and last year of the financial table.
SELECT min(year) AS min_year, max(year) AS max_year FROM gold_financial_analytics
