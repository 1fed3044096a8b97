SELECT orgao, count(*) AS qtd_trechos,
    count(*) - count(meio_transporte) AS missing_legs,
    count(*) FILTER (lower(strip_accents(meio_transporte)) = 'invalido') AS invalid_legs,
    invalid_legs / nullif(count(meio_transporte), 0) AS invalid_rate
FROM agency_trips JOIN legs_without_ids USING (id_viagem)
GROUP BY orgao
