-- Raw tickets, typed and with the reason against them. Trips are not sought.
WITH typed AS (
    SELECT trim(id_viagem, ' ') AS id_viagem,
        nullif(trim(meio_transporte, ' '), '') AS meio_transporte,
        nullif(trim(pais_origem_ida, ' '), '') AS pais_origem_ida,
        nullif(trim(uf_origem_ida, ' '), '') AS uf_origem_ida,
        nullif(trim(cidade_origem_ida, ' '), '') AS cidade_origem_ida,
        nullif(trim(pais_destino_ida, ' '), '') AS pais_destino_ida,
        nullif(trim(uf_destino_ida, ' '), '') AS uf_destino_ida,
        nullif(trim(cidade_destino_ida, ' '), '') AS cidade_destino_ida,
        fares.amount AS valor_passagem,
        fees.amount AS taxa_servico,
        issues.day AS data_emissao,
        fares.bad OR fees.bad OR issues.bad AS bad
    FROM raw_passagem
    LEFT JOIN amount_texts fares ON fares.text = valor_passagem
    LEFT JOIN amount_texts fees ON fees.text = taxa_servico
    LEFT JOIN date_texts issues ON issues.text = data_emissao
)
SELECT * EXCLUDE (bad),
    CASE WHEN bad THEN 'bad_value'
         WHEN length(id_viagem) > 20 OR length(meio_transporte) > 50
           OR length(pais_origem_ida) > 60 OR length(pais_destino_ida) > 60
           OR length(uf_origem_ida) > 40 OR length(uf_destino_ida) > 40
           OR length(cidade_origem_ida) > 80 OR length(cidade_destino_ida) > 80 THEN 'too_long'
         WHEN valor_passagem < 0 OR taxa_servico < 0 THEN 'negative'
    END AS reason
FROM typed
