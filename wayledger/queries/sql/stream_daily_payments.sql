SELECT CAST(issued_at AS DATE) AS issue_day,
    lower(strip_accents(trim(tipo_pagamento, ' '))) AS payment_type,
    count(*) AS qtd_pagamentos,
    CAST(sum(amount) AS DECIMAL(22,2)) AS total_pago,
    count(*) FILTER (received_at > issued_at + INTERVAL 24 HOURS) AS late_payments
FROM (SELECT DISTINCT * FROM feed_pagamento) LEFT JOIN amount_texts ON text = valor
WHERE tipo_pagamento IS NOT NULL AND bad IS NOT TRUE AND (amount < 0) IS NOT TRUE
GROUP BY ALL
