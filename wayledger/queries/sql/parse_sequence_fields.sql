WITH texts AS (
    SELECT coalesce(sequencia_trecho, '') AS raw_text,
        CASE WHEN regexp_full_match(trim(raw_text, ' '), '[0-9]+')
             THEN TRY_CAST(raw_text AS INTEGER) END AS number
    FROM raw_trecho
)
SELECT 'sequencia_trecho' AS column_name, raw_text, count(*) AS row_count,
    CASE WHEN trim(raw_text, ' ') = '' THEN 'blank' WHEN number IS NULL THEN 'bad' ELSE 'ok' END
        AS status,
    number
FROM texts
GROUP BY raw_text, number
