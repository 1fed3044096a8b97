SELECT table_name, column_name, id_viagem, amount
FROM raw_cells JOIN amount_texts USING (text)
WHERE amount < 0
  AND column_name IN ('valor_diarias', 'valor', 'valor_passagem', 'taxa_servico', 'numero_diarias')
