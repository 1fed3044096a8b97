WITH agencies AS (
    SELECT orgao, count(*) AS n, list_sort(list(valor_total)) AS costs
    FROM agency_trips GROUP BY orgao HAVING count(*) >= 30
), quartiles AS (
    SELECT orgao, costs[(n + 3) // 4] AS q1, costs[(3 * n + 3) // 4] AS q3 FROM agencies
)
SELECT id_viagem, orgao, valor_total, q1, q3, CAST(q3 + 3 * (q3 - q1) AS DECIMAL(14,2)) AS fence
FROM agency_trips JOIN quartiles USING (orgao)
WHERE valor_total > fence
