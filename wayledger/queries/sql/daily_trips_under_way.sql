WITH days AS (
    SELECT orgao, data_inicio, data_inicio + CAST(unnest(range(duracao_dias)) AS INTEGER) AS day,
        CAST((CAST(valor_total * 200 AS HUGEINT) + sign(valor_total) * duracao_dias)
             // nullif(2 * duracao_dias, 0) * 0.01 AS DECIMAL(12,2)) AS cost
    FROM agency_trips WHERE duracao_dias >= 1
)
SELECT orgao, day AS trip_day, count(*) AS trips_under_way,
    count(*) FILTER (day = data_inicio) AS trips_starting,
    CAST(sum(cost) AS DECIMAL(22,2)) AS accrued_cost
FROM days
GROUP BY orgao, day
