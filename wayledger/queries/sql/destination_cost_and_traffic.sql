WITH visits AS (
    SELECT destination, min(destino_cidade || '/' || destino_uf) AS spelling,
        count(*) AS legs, valor_total
    FROM placed_legs JOIN silver_trips USING (id_viagem)
    WHERE destination IS NOT NULL
    GROUP BY destination, id_viagem, valor_total
), places AS (
    SELECT min(spelling) AS destino,
        CAST(sum(legs) AS BIGINT) AS qtd_trechos,
        count(*) AS qtd_viagens,
        CAST((CAST(sum(valor_total) * 2000000 AS HUGEINT) + sign(sum(valor_total)) * count(*))
             // nullif(2 * count(*), 0) * 0.000001 AS DECIMAL(16,6)) AS custo_medio
    FROM visits
    GROUP BY destination
    HAVING count(*) >= 30
)
SELECT *,
    CAST(rank() OVER (ORDER BY custo_medio DESC) AS INTEGER) AS cost_rank,
    CAST(rank() OVER (ORDER BY qtd_trechos DESC) AS INTEGER) AS traffic_rank
FROM places
