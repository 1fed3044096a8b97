WITH routes AS (
    SELECT
        lower(strip_accents(concat(cidade_origem_ida, '/', uf_origem_ida, '/',
                                   pais_origem_ida))) AS origin,
        lower(strip_accents(concat(cidade_destino_ida, '/', uf_destino_ida, '/',
                                   pais_destino_ida))) AS destination,
        lower(strip_accents(coalesce(meio_transporte, ''))) AS transport_mode,
        count(*) AS tickets,
        list_sort(list(valor_passagem)) AS fares
    FROM tickets_without_ids
    WHERE valor_passagem > 0 AND cidade_origem_ida IS NOT NULL AND cidade_destino_ida IS NOT NULL
    GROUP BY ALL
)
SELECT origin, destination, transport_mode, tickets,
    fares[1] AS min_fare,
    CAST((fares[(tickets + 1) // 2] + fares[tickets // 2 + 1]) * 0.5 AS DECIMAL(11,3))
        AS median_fare,
    fares[-1] AS max_fare
FROM routes
