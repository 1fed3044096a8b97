WITH travellers AS (
    SELECT orgao, lower(strip_accents(nome_viajante)) AS traveller, count(*) AS qtd_viagens,
        CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total
    FROM agency_trips
    WHERE traveller <> 'nome sob reserva'
    GROUP BY ALL
)
SELECT orgao, CAST(row_number() OVER agency AS INTEGER) AS rank_no,
    traveller, qtd_viagens, custo_total
FROM travellers
WINDOW agency AS (PARTITION BY orgao ORDER BY custo_total DESC, traveller)
QUALIFY rank_no <= 10
