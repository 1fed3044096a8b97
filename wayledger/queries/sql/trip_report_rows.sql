SELECT id_viagem,
    right(id_viagem, 6) || ' (' || left(nome_orgao_superior, 28) || ')' AS label,
    valor_total,
    'R$ ' || CASE WHEN valor_total < 0 THEN '-' ELSE '' END
        || replace(format('{:,}', cents // 100), ',', '.')
        || ',' || printf('%02d', cents % 100) AS valor_total_text
FROM (SELECT *, CAST(abs(valor_total) * 100 AS BIGINT) AS cents FROM silver_trips)
