SELECT CASE WHEN id_viagem IS NULL THEN 'null' ELSE 'duplicate' END AS problem, id_viagem,
    count(*) AS row_count, count(DISTINCT trip) AS distinct_rows
FROM (SELECT * REPLACE (trim(id_viagem, ' ') AS id_viagem) FROM raw_viagem) trip
GROUP BY id_viagem
HAVING id_viagem IS NULL OR count(*) > 1
