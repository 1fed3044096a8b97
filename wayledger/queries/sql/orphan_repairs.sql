WITH ids AS (
    SELECT *, ltrim(regexp_replace(id_viagem, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '0') AS bare_id
    FROM (
        SELECT * FROM check_orphans WHERE reason = 'unknown_trip'
        UNION ALL BY NAME SELECT id_viagem FROM silver_trips
    )
)
SELECT lost.table_name, lost.id_viagem, min(trips.id_viagem) AS meant_id, lost.row_count
FROM ids lost JOIN ids trips USING (bare_id)
WHERE lost.table_name IS NOT NULL AND trips.table_name IS NULL AND bare_id <> ''
GROUP BY ALL
HAVING count(*) = 1
