-- Invoices whose total amount is negative.
SELECT billing_id, total_amount FROM stg_billing WHERE total_amount < 0
