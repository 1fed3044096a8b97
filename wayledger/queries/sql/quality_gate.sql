WITH counts(check_name, subject, failing_rows, total_rows, most) AS (
    SELECT 'discard_rate', 'silver_viagem',
        count(*) - (SELECT count(*) FROM silver_trips), count(*), 0.025 FROM raw_viagem
    UNION ALL
    SELECT 'discard_rate', 'silver_pagamento',
        count(*) - (SELECT count(*) FROM payments_without_ids), count(*), 0.025 FROM raw_pagamento
    UNION ALL
    SELECT 'discard_rate', 'silver_passagem',
        count(*) - (SELECT count(*) FROM tickets_without_ids), count(*), 0.025 FROM raw_passagem
    UNION ALL
    SELECT 'discard_rate', 'silver_trecho',
        count(*) - (SELECT count(*) FROM legs_without_ids), count(*), 0.025 FROM raw_trecho
    UNION ALL
    SELECT 'null_rate', 'data_inicio', count(*) FILTER (data_inicio IS NULL),
        count(*), 0.01 FROM silver_trips
    UNION ALL
    SELECT 'null_rate', 'data_fim', count(*) FILTER (data_fim IS NULL),
        count(*), 0.01 FROM silver_trips
    UNION ALL
    SELECT 'null_rate', 'valor', count(*) FILTER (valor IS NULL),
        count(*), 0.01 FROM payments_without_ids
    UNION ALL
    SELECT 'null_rate', 'data_emissao', count(*) FILTER (data_emissao IS NULL),
        count(*), 0.01 FROM tickets_without_ids
    UNION ALL
    SELECT 'null_rate', 'destino_cidade', count(*) FILTER (destino_cidade IS NULL),
        count(*), 0.01 FROM legs_without_ids
    UNION ALL
    SELECT 'range_rate', 'duracao_dias', count(*) FILTER (duracao_dias NOT BETWEEN 1 AND 366),
        count(*), 0.01 FROM silver_trips
    UNION ALL
    SELECT 'range_rate', 'valor_total', count(*) FILTER (valor_total < 0),
        count(*), 0.01 FROM silver_trips
)
SELECT check_name, subject, failing_rows, total_rows,
    failing_rows / greatest(total_rows, 1) AS observed,
    CAST(most AS DOUBLE) AS max_rate,
    failing_rows <= most * total_rows AS passed,
    bool_and(failing_rows <= most * total_rows) OVER () AS gate_passed
FROM counts
