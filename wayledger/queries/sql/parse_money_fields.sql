WITH cells(column_name, text) AS (
    SELECT 'valor_diarias', valor_diarias FROM raw_viagem
    UNION ALL SELECT 'valor_passagens', valor_passagens FROM raw_viagem
    UNION ALL SELECT 'valor_devolucao', valor_devolucao FROM raw_viagem
    UNION ALL SELECT 'valor_outros_gastos', valor_outros_gastos FROM raw_viagem
    UNION ALL SELECT 'valor', valor FROM raw_pagamento
    UNION ALL SELECT 'valor_passagem', valor_passagem FROM raw_passagem
    UNION ALL SELECT 'taxa_servico', taxa_servico FROM raw_passagem
    UNION ALL SELECT 'numero_diarias', numero_diarias FROM raw_trecho
)
SELECT column_name, coalesce(text, '') AS raw_text, count(*) AS row_count,
    CASE WHEN bad THEN 'bad' WHEN amount IS NULL THEN 'blank' ELSE 'ok' END AS status,
    amount
FROM cells LEFT JOIN amount_texts USING (text)
GROUP BY ALL
