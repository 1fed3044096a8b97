WITH modes AS (
    SELECT id_viagem, lower(strip_accents(meio_transporte)) AS mode
    FROM legs_without_ids
    WHERE meio_transporte IS NOT NULL
    GROUP BY id_viagem, mode
    QUALIFY row_number() OVER (PARTITION BY id_viagem ORDER BY count(*) DESC, mode) = 1
)
SELECT coalesce(mode, '') AS main_mode,
    count(*) AS qtd_viagens,
    CAST(coalesce(sum(valor_diarias), 0) AS DECIMAL(22,2)) AS per_diem_total,
    CAST(coalesce(sum(valor_passagens), 0) AS DECIMAL(22,2)) AS ticket_total,
    CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total,
    per_diem_total / nullif(per_diem_total + ticket_total, 0) AS per_diem_share
FROM silver_trips LEFT JOIN modes USING (id_viagem)
GROUP BY main_mode
