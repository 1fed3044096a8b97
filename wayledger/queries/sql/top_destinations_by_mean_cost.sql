SELECT CAST(row_number() OVER (ORDER BY custo_medio DESC, destino) AS INTEGER) AS rank_no,
    destino, qtd_viagens, custo_medio
FROM destination_cost_and_traffic
QUALIFY rank_no <= 3
