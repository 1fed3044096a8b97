-- Raw legs, typed and with the reason against them. Trips are not sought.
WITH numbered AS (
    SELECT *, CASE WHEN regexp_full_match(trim(sequencia_trecho, ' '), '[0-9]+')
                   THEN TRY_CAST(sequencia_trecho AS INTEGER) END AS number
    FROM raw_trecho
), typed AS (
    SELECT trim(id_viagem, ' ') AS id_viagem,
        number AS sequencia_trecho,
        departures.day AS origem_data,
        nullif(trim(origem_uf, ' '), '') AS origem_uf,
        nullif(trim(origem_cidade, ' '), '') AS origem_cidade,
        arrivals.day AS destino_data,
        nullif(trim(destino_uf, ' '), '') AS destino_uf,
        nullif(trim(destino_cidade, ' '), '') AS destino_cidade,
        nullif(trim(meio_transporte, ' '), '') AS meio_transporte,
        per_diems.amount AS numero_diarias,
        departures.bad OR arrivals.bad OR per_diems.bad
            OR (number IS NULL AND trim(sequencia_trecho, ' ') <> '') AS bad
    FROM numbered
    LEFT JOIN date_texts departures ON departures.text = origem_data
    LEFT JOIN date_texts arrivals ON arrivals.text = destino_data
    LEFT JOIN amount_texts per_diems ON per_diems.text = numero_diarias
)
SELECT * EXCLUDE (bad),
    CASE WHEN bad THEN 'bad_value'
         WHEN length(id_viagem) > 20 OR length(meio_transporte) > 50
           OR length(origem_uf) > 40 OR length(destino_uf) > 40
           OR length(origem_cidade) > 80 OR length(destino_cidade) > 80 THEN 'too_long'
         WHEN numero_diarias < 0 THEN 'negative'
         WHEN count(sequencia_trecho) OVER (PARTITION BY id_viagem, sequencia_trecho) > 1
           THEN 'duplicate_key'
    END AS reason
FROM typed
