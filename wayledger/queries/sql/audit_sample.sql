WITH lots AS (
    SELECT id_viagem, orgao, valor_total, sha256('audit:' || id_viagem) AS lot,
        count(*) OVER (PARTITION BY orgao) AS agency_trips
    FROM agency_trips
)
SELECT *, agency_trips / ((agency_trips + 49) // 50) AS weight
FROM lots
QUALIFY row_number() OVER (PARTITION BY orgao ORDER BY lot) <= (agency_trips + 49) // 50
