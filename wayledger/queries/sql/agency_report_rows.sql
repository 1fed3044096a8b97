WITH cents AS (
    SELECT *, CAST(total_pago * 100 AS BIGINT) AS total,
        CAST(ticket_medio * 100 AS BIGINT) - CAST(ticket_medio % 0.02 = 0.005 AS INTEGER) AS mean
    FROM gold_agency_spend
)
SELECT CAST(row_number() OVER (ORDER BY total_pago DESC NULLS LAST, orgao) AS INTEGER) AS rank_no,
    orgao,
    left(orgao, 45) AS short_name,
    'R$ ' || replace(format('{:,}', total // 100), ',', '.') || ',' || printf('%02d', total % 100)
        AS total_pago_text,
    'R$ ' || replace(format('{:,}', mean // 100), ',', '.') || ',' || printf('%02d', mean % 100)
        AS ticket_medio_text,
    total_pago / 1000000 AS total_millions
FROM cents
