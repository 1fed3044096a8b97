SELECT min(destino_uf) AS destino_uf,
    count(*) AS qtd_trechos,
    count(DISTINCT id_viagem) AS qtd_viagens,
    qtd_trechos / qtd_viagens AS legs_per_trip
FROM legs_without_ids
WHERE destino_uf IS NOT NULL
GROUP BY lower(strip_accents(destino_uf))
