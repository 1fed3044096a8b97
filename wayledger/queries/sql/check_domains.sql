WITH cells AS (
    SELECT *, trim(text, ' ') AS bad_text,
        CASE WHEN column_name = 'viagem_urgente' THEN 5
             WHEN column_name = 'id_viagem' THEN 20
             WHEN column_name = 'num_proposta' AND table_name IN ('raw_viagem', 'raw_pagamento')
                 THEN 20
             WHEN column_name = 'cod_orgao_superior' AND table_name = 'raw_viagem' THEN 20
             WHEN column_name IN ('uf_origem_ida', 'uf_destino_ida', 'origem_uf', 'destino_uf')
                 THEN 40
             WHEN column_name IN ('situacao', 'tipo_pagamento', 'meio_transporte') THEN 50
             WHEN column_name IN ('pais_origem_ida', 'pais_destino_ida') THEN 60
             WHEN column_name IN ('cidade_origem_ida', 'cidade_destino_ida', 'origem_cidade',
                                  'destino_cidade') THEN 80
             WHEN column_name = 'nome_orgao_superior' AND table_name = 'raw_viagem' THEN 255
             WHEN column_name IN ('nome_viajante', 'cargo', 'nome_orgao_pagador',
                                  'nome_ug_pagadora') THEN 255
             WHEN column_name IN ('destinos', 'motivo') THEN 4000
        END AS width
    FROM raw_cells
)
SELECT table_name, column_name, id_viagem,
    CASE WHEN length(bad_text) > width THEN 'too_long'
         WHEN amount_texts.bad AND regexp_matches(column_name, '^valor|taxa_servico|numero_diarias')
             THEN 'bad_amount'
         WHEN date_texts.bad AND regexp_matches(column_name, '^data_|_data$') THEN 'bad_date'
         WHEN column_name = 'sequencia_trecho' AND bad_text <> ''
             AND (regexp_matches(bad_text, '[^0-9]') OR TRY_CAST(bad_text AS INTEGER) IS NULL)
             THEN 'bad_integer'
    END AS problem,
    bad_text
FROM cells LEFT JOIN amount_texts USING (text) LEFT JOIN date_texts USING (text)
WHERE problem IS NOT NULL
