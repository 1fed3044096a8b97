WITH cells(column_name, text) AS (
    SELECT 'data_inicio', data_inicio FROM raw_viagem
    UNION ALL SELECT 'data_fim', data_fim FROM raw_viagem
    UNION ALL SELECT 'data_emissao', data_emissao FROM raw_passagem
    UNION ALL SELECT 'origem_data', origem_data FROM raw_trecho
    UNION ALL SELECT 'destino_data', destino_data FROM raw_trecho
)
SELECT column_name, coalesce(text, '') AS raw_text, count(*) AS row_count,
    CASE WHEN bad THEN 'bad' WHEN day IS NULL THEN 'blank' ELSE 'ok' END AS status,
    day AS parsed_date
FROM cells LEFT JOIN date_texts USING (text)
GROUP BY ALL
