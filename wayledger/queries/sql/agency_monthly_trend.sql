WITH months AS (
    SELECT orgao, date_trunc('month', data_inicio) AS month, count(*) AS trips,
        CAST(sum(valor_total) AS DECIMAL(22,2)) AS cost
    FROM agency_trips WHERE data_inicio IS NOT NULL GROUP BY ALL
)
SELECT m.orgao, strftime(m.month, '%Y-%m') AS start_month, m.trips AS qtd_viagens,
    m.cost AS custo_total,
    coalesce(earlier.cost, 0) AS previous_total,
    (m.cost - earlier.cost) / nullif(earlier.cost, 0) AS change_rate,
    CAST(sum(m.cost) OVER (PARTITION BY m.orgao, year(m.month) ORDER BY m.month) AS DECIMAL(22,2))
        AS year_to_date
FROM months m
LEFT JOIN months earlier ON earlier.orgao = m.orgao AND earlier.month + INTERVAL 1 MONTH = m.month
