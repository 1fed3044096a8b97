SELECT id_viagem, sequencia_trecho,
    lag(sequencia_trecho) OVER trip AS previous_sequence,
    coalesce(origin <> lag(destination) OVER trip, false) AS place_break,
    coalesce(origem_data < lag(destino_data) OVER trip, false) AS time_break,
    sequencia_trecho - lag(sequencia_trecho) OVER trip > 1 AS sequence_gap
FROM placed_legs
WHERE sequencia_trecho IS NOT NULL
WINDOW trip AS (PARTITION BY id_viagem ORDER BY sequencia_trecho)
QUALIFY place_break OR time_break OR sequence_gap
