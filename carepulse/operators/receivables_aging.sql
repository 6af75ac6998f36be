-- Open invoices per clinic and age at 2024-10-01.
WITH unpaid AS (
    SELECT billing_id, max(total_amount) AS amount, DATE '2024-10-01' - min(billing_date) AS days
    FROM stg_billing GROUP BY billing_id
    HAVING bool_or(payment_status IN ('pending', 'overdue'))
       AND NOT coalesce(bool_or(payment_status IN ('paid', 'cancelled')), false)
), placed AS (
    SELECT b.billing_id, min(a.clinic_id) AS clinic_id
    FROM stg_billing b LEFT JOIN stg_appointments a ON b.appointment_id = a.appointment_id
    GROUP BY b.billing_id
)
SELECT clinic_id,
       CASE WHEN days < 0 THEN 'future' WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       count(*) AS invoices,
       CAST(sum(amount) AS DECIMAL(20,2)) AS outstanding
FROM unpaid JOIN placed USING (billing_id)
GROUP BY ALL
