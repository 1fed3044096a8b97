SELECT CAST(row_number() OVER (ORDER BY qtd_trechos DESC, destino_uf) AS INTEGER) AS rank_no,
    destino_uf, qtd_trechos, qtd_viagens
FROM legs_per_trip
QUALIFY rank_no <= 10
