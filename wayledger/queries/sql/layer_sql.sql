SELECT 'raw_pagamento' AS object_name, count(*) AS row_count, count(*) AS payments,
    CAST(NULL AS DECIMAL(22,2)) AS total_paid
FROM raw_pagamento
UNION ALL
SELECT 'silver_pagamento', count(*), count(*), CAST(sum(valor) AS DECIMAL(22,2))
FROM payments_without_ids
UNION ALL
SELECT unnest(['gold_orgao_gastos', 'vw_gold_orgao_gastos']), count(*),
    CAST(coalesce(sum(qtd_pagamentos), 0) AS BIGINT), CAST(sum(total_pago) AS DECIMAL(22,2))
FROM gold_agency_spend
