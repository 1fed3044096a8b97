WITH starts AS (
    SELECT id_viagem, min(data_inicio) AS first_day
    FROM judged_trips WHERE record_id IS NULL GROUP BY id_viagem
)
SELECT 'raw_' || entity AS table_name,
    coalesce(strftime(first_day, '%Y-%m'), 'unknown') AS ref_month,
    count(*) AS row_count
FROM judged_rows LEFT JOIN starts USING (id_viagem)
GROUP BY ALL
