SELECT id_viagem, nome_orgao_superior, count(*) AS qtd_pagamentos,
    CAST(coalesce(sum(valor), 0) AS DECIMAL(22,2)) AS total_pago,
    valor_devolucao,
    CAST(total_pago - coalesce(valor_devolucao, 0) AS DECIMAL(22,2)) AS outstanding
FROM silver_trips JOIN payments_without_ids USING (id_viagem)
WHERE lower(strip_accents(situacao)) = 'cancelada'
GROUP BY id_viagem, nome_orgao_superior, valor_devolucao
HAVING outstanding > 0
