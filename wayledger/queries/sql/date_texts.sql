-- Every date text that occurs, with its day, or marked as bad.
WITH texts AS (
    SELECT unnest([data_inicio, data_fim]) AS text FROM raw_viagem
    UNION SELECT unnest([data_inicio, data_fim]) FROM feed_viagem
    UNION SELECT data_emissao FROM raw_passagem
    UNION SELECT unnest([origem_data, destino_data]) FROM raw_trecho
)
SELECT text,
    CASE WHEN regexp_full_match(trim(text, ' '), '[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}')
         THEN CAST(try_strptime(trim(text, ' '), '%d/%m/%Y') AS DATE) END AS day,
    day IS NULL AND trim(text, ' ') <> '' AS bad
FROM texts
