WITH named AS (
    SELECT id_viagem, valor,
        lower(strip_accents(coalesce(nome_orgao_pagador, ''))) AS payer,
        lower(strip_accents(coalesce(nome_ug_pagadora, ''))) AS paying_unit
    FROM payments_without_ids
)
SELECT CASE grouping(payer, paying_unit) WHEN 0 THEN 'unit' WHEN 1 THEN 'payer' ELSE 'total' END
        AS grain,
    payer, paying_unit,
    count(*) AS qtd_pagamentos,
    count(DISTINCT id_viagem) AS qtd_viagens,
    CAST(sum(valor) AS DECIMAL(22,2)) AS total_pago
FROM named
GROUP BY ROLLUP (payer, paying_unit)
HAVING count(*) > 0
