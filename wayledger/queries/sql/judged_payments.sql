-- Raw payments, then feed records, typed and with the reason against them. Trips are not sought.
WITH delivered AS (
    SELECT * FROM raw_pagamento UNION ALL BY NAME SELECT DISTINCT * FROM feed_pagamento
), typed AS (
    SELECT record_id, issued_at, received_at,
        trim(id_viagem, ' ') AS id_viagem,
        nullif(trim(num_proposta, ' '), '') AS num_proposta,
        nullif(trim(nome_orgao_pagador, ' '), '') AS nome_orgao_pagador,
        nullif(trim(nome_ug_pagadora, ' '), '') AS nome_ug_pagadora,
        trim(tipo_pagamento, ' ') AS tipo_pagamento,
        amount AS valor,
        bad
    FROM delivered LEFT JOIN amount_texts ON text = valor
)
SELECT * EXCLUDE (bad),
    CASE WHEN id_viagem IS NULL OR tipo_pagamento IS NULL THEN 'missing_required'
         WHEN bad THEN 'bad_value'
         WHEN length(id_viagem) > 20 OR length(num_proposta) > 20 OR length(tipo_pagamento) > 50
           OR length(nome_orgao_pagador) > 255 OR length(nome_ug_pagadora) > 255 THEN 'too_long'
         WHEN valor < 0 THEN 'negative'
    END AS reason
FROM typed
