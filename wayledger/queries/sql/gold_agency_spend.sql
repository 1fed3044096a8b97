-- DuckDB divides decimals as doubles, so means are rounded in whole numbers of millionths.
SELECT min(nome_orgao_superior) AS orgao,
    count(DISTINCT id_viagem) AS qtd_viagens,
    count(*) AS qtd_pagamentos,
    CAST(sum(valor) AS DECIMAL(22,2)) AS total_pago,
    CAST((CAST(sum(valor) * 2000000 AS HUGEINT) + sign(sum(valor)) * count(valor))
         // nullif(2 * count(valor), 0) * 0.000001 AS DECIMAL(16,6)) AS ticket_medio
FROM silver_trips JOIN payments_without_ids USING (id_viagem)
GROUP BY lower(strip_accents(nome_orgao_superior))
