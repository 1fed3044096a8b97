SELECT * EXCLUDE (record_id, issued_at), record_id
FROM trip_versions
QUALIFY row_number() OVER (
    PARTITION BY id_viagem ORDER BY issued_at DESC NULLS LAST, record_id DESC
) = 1
