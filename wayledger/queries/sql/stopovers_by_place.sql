WITH legs AS (
    SELECT destination, lead(sequencia_trecho) OVER trip IS NULL AS is_last,
        lead(origem_data) OVER trip - destino_data AS days
    FROM placed_legs
    WHERE sequencia_trecho IS NOT NULL
    WINDOW trip AS (PARTITION BY id_viagem ORDER BY sequencia_trecho)
)
SELECT destination AS place, count(*) AS arrivals,
    count(*) FILTER (is_last) AS endings,
    count(*) FILTER (NOT is_last AND days IS NULL) AS undated,
    count(*) FILTER (days <= 0) AS stopovers,
    count(*) FILTER (days > 0) AS stays,
    CAST(coalesce(sum(days) FILTER (days > 0), 0) AS BIGINT) AS nights
FROM legs
WHERE destination IS NOT NULL
GROUP BY destination
