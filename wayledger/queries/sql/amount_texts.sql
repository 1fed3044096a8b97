-- Every amount text that occurs, with its value, or marked as bad.
WITH texts AS (
    SELECT unnest([valor_diarias, valor_passagens, valor_devolucao, valor_outros_gastos]) AS text
    FROM raw_viagem
    UNION SELECT unnest([valor_diarias, valor_passagens, valor_devolucao, valor_outros_gastos])
    FROM feed_viagem
    UNION SELECT valor FROM raw_pagamento
    UNION SELECT valor FROM feed_pagamento
    UNION SELECT unnest([valor_passagem, taxa_servico]) FROM raw_passagem
    UNION SELECT numero_diarias FROM raw_trecho
), read AS (
    SELECT text, replace(trim(text, ' '), '.', '') AS digits,
        CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+,?[0-9]*|,[0-9]+)')
             THEN TRY_CAST(replace(digits, ',', '.') AS DECIMAL(38,2)) END AS number
    FROM texts
)
SELECT text,
    CAST(CASE WHEN abs(number) < 100000000 THEN number END AS DECIMAL(10,2)) AS amount,
    amount IS NULL AND trim(text, ' ') <> '' AS bad
FROM read
