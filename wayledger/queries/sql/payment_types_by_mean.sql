WITH types AS (
    SELECT min(tipo_pagamento) AS tipo_pagamento,
        count(*) AS qtd_pagamentos,
        CAST((CAST(sum(valor) * 2000000 AS HUGEINT) + sign(sum(valor)) * count(valor))
             // nullif(2 * count(valor), 0) * 0.000001 AS DECIMAL(16,6)) AS valor_medio,
        CAST(sum(valor) AS DECIMAL(22,2)) AS valor_total
    FROM payments_without_ids
    GROUP BY lower(strip_accents(tipo_pagamento))
)
SELECT CAST(row_number() OVER dearest AS INTEGER) AS rank_no, *
FROM types
WINDOW dearest AS (ORDER BY valor_medio DESC NULLS LAST, tipo_pagamento)
