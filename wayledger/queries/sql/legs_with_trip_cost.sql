SELECT id_viagem, sequencia_trecho, meio_transporte, destino_cidade || '/' || destino_uf AS destino,
    nome_orgao_superior, valor_total
FROM legs_without_ids JOIN silver_trips USING (id_viagem)
