SELECT row_number() OVER dearest AS rank_no, id_viagem, valor_total,
    CAST(sum(valor_total) OVER dearest AS DECIMAL(22,2)) AS running_total,
    sum(valor_total) OVER dearest / nullif(sum(valor_total) OVER (), 0) AS running_share
FROM silver_trips
WINDOW dearest AS (ORDER BY valor_total DESC, id_viagem)
