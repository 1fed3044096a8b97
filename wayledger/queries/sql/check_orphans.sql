SELECT 'raw_' || entity AS table_name, id_viagem,
    CASE WHEN id_viagem IS NULL THEN 'null_id'
         WHEN not_in_raw THEN 'unknown_trip'
         ELSE 'rejected_trip' END AS reason,
    count(*) AS row_count
FROM judged_rows
WHERE not_in_silver
GROUP BY entity, id_viagem, not_in_raw
