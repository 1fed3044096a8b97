WITH items AS (
    SELECT id_viagem, 'diarias' AS item, coalesce(valor_diarias, 0) AS amount FROM silver_trips
    UNION ALL SELECT id_viagem, 'passagem', coalesce(valor_passagens, 0) FROM silver_trips
)
SELECT items.id_viagem, item, CAST(amount AS DECIMAL(10,2)) AS declared,
    CAST(coalesce(sum(valor), 0) AS DECIMAL(22,2)) AS paid,
    count(p.id_viagem) AS qtd_pagamentos,
    CAST(paid - amount AS DECIMAL(22,2)) AS gap
FROM items
LEFT JOIN payments_without_ids p
    ON p.id_viagem = items.id_viagem AND lower(strip_accents(tipo_pagamento)) = item
GROUP BY items.id_viagem, item, amount
HAVING gap <> 0
