WITH trips AS (
    SELECT id_viagem, data_inicio, data_fim, lower(strip_accents(nome_viajante)) AS traveller
    FROM silver_trips
    WHERE duracao_dias >= 1 AND traveller <> 'nome sob reserva'
)
SELECT a.traveller, a.id_viagem AS id_a, b.id_viagem AS id_b,
    greatest(a.data_inicio, b.data_inicio) AS shared_from,
    CAST(least(a.data_fim, b.data_fim) - shared_from + 1 AS INTEGER) AS shared_days
FROM trips a JOIN trips b ON a.traveller = b.traveller AND a.id_viagem < b.id_viagem
WHERE shared_days >= 2
