WITH states AS (
    SELECT *, (situacao, nome_orgao_superior, data_inicio, data_fim, valor_total) AS state
    FROM trip_versions
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY id_viagem ORDER BY issued_at NULLS FIRST, record_id
    )
)
SELECT id_viagem, CAST(row_number() OVER trip AS INTEGER) AS version_no,
    situacao, nome_orgao_superior, data_inicio, data_fim, valor_total,
    issued_at AS valid_from,
    lead(issued_at) OVER trip AS valid_to,
    lead(issued_at) OVER trip IS NULL AS is_current
FROM changes
WINDOW trip AS (PARTITION BY id_viagem ORDER BY issued_at NULLS FIRST, record_id)
