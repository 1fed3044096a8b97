-- Silver legs without their generated key.
SELECT * EXCLUDE (reason)
FROM judged_legs
WHERE reason IS NULL AND id_viagem IN (SELECT id_viagem FROM silver_trips)
