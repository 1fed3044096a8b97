WITH cells(column_name, spelling) AS (
    SELECT 'nome_orgao_superior', nome_orgao_superior FROM silver_trips
    UNION ALL SELECT 'tipo_pagamento', tipo_pagamento FROM payments_without_ids
    UNION ALL SELECT 'meio_transporte', meio_transporte FROM legs_without_ids
    UNION ALL SELECT 'destino_uf', destino_uf FROM legs_without_ids
    UNION ALL SELECT 'destino_cidade', destino_cidade FROM legs_without_ids
)
SELECT column_name, spelling, lower(strip_accents(spelling)) AS folded,
    min(spelling) OVER (PARTITION BY column_name, folded) AS label,
    count(*) AS row_count
FROM cells
WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
