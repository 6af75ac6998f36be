-- What each insurer covers of each clinic's revenue.
WITH insurers AS (
    SELECT patient_id, min(insurance_company) AS insurance_company FROM stg_patients GROUP BY patient_id
), rows_labelled AS (
    SELECT c.clinic_name, i.insurance_company, f.insurance_amount, f.total_amount
    FROM fact_billing f
    LEFT JOIN stg_clinics c ON f.clinic_id = c.clinic_id
    LEFT JOIN insurers i ON f.patient_id = i.patient_id
), sums AS (
    SELECT clinic_name, insurance_company, count(*) AS invoices,
           sum(coalesce(insurance_amount, 0)) AS covered, sum(total_amount) AS revenue
    FROM rows_labelled GROUP BY clinic_name, insurance_company
), whole AS (
    SELECT clinic_name, insurance_company, invoices, covered,
           CAST(100 * covered AS HUGEINT) AS part, CAST(100 * sum(revenue) OVER (PARTITION BY clinic_name) AS HUGEINT) AS revenue
    FROM sums
)
SELECT clinic_name, insurance_company, invoices, CAST(covered AS DECIMAL(20,2)) AS covered,
       CASE WHEN revenue = 0 THEN NULL
            ELSE sign(part) * sign(revenue) * CAST((20000 * abs(part) + abs(revenue)) // (2 * abs(revenue)) AS DOUBLE) / 100 END AS revenue_pct
FROM whole
