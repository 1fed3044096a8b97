WITH trips AS (
    SELECT *, coalesce(strftime(data_inicio, '%Y-%m'), 'unknown') AS start_month,
        coalesce(lower(strip_accents(viagem_urgente)), 'unknown') AS urgency
    FROM agency_trips
)
SELECT orgao, start_month, urgency, count(*) AS qtd_viagens,
    CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total,
    avg(duracao_dias) AS mean_days
FROM trips
GROUP BY CUBE (orgao, start_month, urgency)
HAVING count(*) > 0
