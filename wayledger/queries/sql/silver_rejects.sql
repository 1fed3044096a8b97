SELECT 'raw_' || entity AS table_name, id_viagem,
    CASE WHEN not_in_silver THEN 'orphan' ELSE reason END AS reason
FROM judged_rows
WHERE not_in_silver OR reason IS NOT NULL
