SELECT CAST(row_number() OVER (ORDER BY sum(valor_total) DESC, orgao) AS INTEGER) AS rank_no,
    orgao,
    count(*) AS qtd_viagens,
    CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total,
    CAST((CAST(sum(valor_total) * 2000000 AS HUGEINT) + sign(sum(valor_total)) * count(*))
         // nullif(2 * count(*), 0) * 0.000001 AS DECIMAL(16,6)) AS custo_medio
FROM agency_trips
GROUP BY orgao
QUALIFY rank_no <= 5
