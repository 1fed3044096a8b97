-- Every row of the four raw tables with its own fault, and whether its trip is in Silver or in Raw.
WITH rows AS (
    SELECT 'viagem' AS entity, id_viagem, reason FROM judged_trips WHERE record_id IS NULL
    UNION ALL SELECT 'pagamento', id_viagem, reason FROM judged_payments WHERE record_id IS NULL
    UNION ALL SELECT 'passagem', id_viagem, reason FROM judged_tickets
    UNION ALL SELECT 'trecho', id_viagem, reason FROM judged_legs
)
SELECT rows.*,
    entity <> 'viagem' AND kept.id_viagem IS NULL AS not_in_silver,
    entity <> 'viagem' AND known.id_viagem IS NULL AS not_in_raw
FROM rows
LEFT JOIN silver_trips kept ON kept.id_viagem = rows.id_viagem
LEFT JOIN (SELECT DISTINCT trim(id_viagem, ' ') AS id_viagem FROM raw_viagem) known
    ON known.id_viagem = rows.id_viagem
