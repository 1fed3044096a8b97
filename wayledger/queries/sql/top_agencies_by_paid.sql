SELECT CAST(row_number() OVER (ORDER BY total_pago DESC NULLS LAST, orgao) AS INTEGER) AS rank_no, *
FROM gold_agency_spend
QUALIFY rank_no <= 10
