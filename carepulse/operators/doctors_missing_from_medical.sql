-- Doctor names with invoices but no appointment; a NULL name never matches.
SELECT DISTINCT f.doctor_name
FROM gold_financial_analytics f
WHERE NOT EXISTS (SELECT 1 FROM gold_medical_performance m WHERE m.doctor_name = f.doctor_name)
