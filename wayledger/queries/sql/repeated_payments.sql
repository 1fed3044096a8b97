SELECT id_viagem,
    lower(strip_accents(tipo_pagamento)) AS payment_type,
    lower(strip_accents(coalesce(nome_ug_pagadora, ''))) AS paying_unit,
    valor, count(*) AS copies,
    CAST(sum(valor) - valor AS DECIMAL(22,2)) AS excess
FROM payments_without_ids
WHERE valor > 0
GROUP BY id_viagem, payment_type, paying_unit, valor
HAVING count(*) > 1
