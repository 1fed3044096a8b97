SELECT id_viagem, cidade_origem_ida, cidade_destino_ida, data_emissao, valor_passagem,
    (SELECT count(*) FROM legs_without_ids legs WHERE legs.id_viagem = tickets.id_viagem)
        AS trip_legs
FROM tickets_without_ids tickets
WHERE cidade_origem_ida IS NOT NULL AND cidade_destino_ida IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM legs_without_ids legs
    WHERE legs.id_viagem = tickets.id_viagem
      AND lower(strip_accents(origem_cidade)) = lower(strip_accents(cidade_origem_ida))
      AND lower(strip_accents(destino_cidade)) = lower(strip_accents(cidade_destino_ida))
)
