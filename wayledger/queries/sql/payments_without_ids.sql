-- Silver payments without their generated key.
SELECT * EXCLUDE (record_id, issued_at, received_at, reason)
FROM judged_payments
WHERE reason IS NULL AND record_id IS NULL AND id_viagem IN (SELECT id_viagem FROM silver_trips)
