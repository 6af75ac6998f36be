-- Invoiced revenue per payment method.
SELECT payment_method, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total
FROM fact_billing
GROUP BY payment_method
