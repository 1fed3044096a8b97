WITH totals AS (
    SELECT count(*) AS qtd_viagens, count(duracao_dias) AS dated_trips,
        CAST((CAST(sum(duracao_dias) * 20000 AS HUGEINT) + sign(sum(duracao_dias)) * dated_trips)
             // nullif(2 * dated_trips, 0) * 0.0001 AS DECIMAL(14,4)) AS media
    FROM silver_trips
)
SELECT *,
    CAST(CASE WHEN abs(media) % 0.2 = 0.05 THEN media - sign(media) * 0.05 ELSE media END
         AS DECIMAL(11,1)) AS media_shown
FROM totals
