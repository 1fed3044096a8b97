SELECT coalesce(lower(strip_accents(viagem_urgente)) = 'sim', false) AS urgent,
    CASE WHEN data_inicio - data_emissao >= 30 THEN '30_plus'
         WHEN data_inicio - data_emissao >= 15 THEN '15_29'
         WHEN data_inicio - data_emissao >= 7 THEN '7_14'
         WHEN data_inicio >= data_emissao THEN '0_6'
         WHEN data_inicio < data_emissao THEN 'after_start'
         ELSE 'unknown' END AS notice_band,
    count(*) AS tickets,
    CAST(sum(valor_passagem) AS DECIMAL(22,2)) AS total_fare,
    CAST((CAST(total_fare * 2000000 AS HUGEINT) + sign(total_fare) * count(valor_passagem))
         // nullif(2 * count(valor_passagem), 0) * 0.000001 AS DECIMAL(16,6)) AS mean_fare
FROM tickets_without_ids JOIN silver_trips USING (id_viagem)
GROUP BY urgent, notice_band
