SELECT * EXCLUDE (received_at, reason)
FROM judged_payments
WHERE reason IS NULL AND record_id IS NOT NULL AND id_viagem IN (SELECT id_viagem FROM silver_trips)
