SELECT * EXCLUDE (record_id, issued_at, reason)
FROM judged_trips
WHERE reason IS NULL AND record_id IS NULL
