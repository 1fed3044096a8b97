SELECT id_viagem, sequencia_trecho, count(*) AS row_count
FROM judged_legs
WHERE id_viagem IS NOT NULL AND sequencia_trecho IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
