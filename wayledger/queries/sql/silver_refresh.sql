SELECT 'silver_' || entity AS table_name,
    count(not_in_silver) AS raw_rows,
    count(*) FILTER (NOT not_in_silver AND reason IS NULL) AS silver_rows,
    count(*) FILTER (not_in_silver) AS orphan_rows,
    count(reason) FILTER (NOT not_in_silver) AS rejected_rows,
    raw_rows <> silver_rows AS has_discards
FROM (VALUES ('viagem'), ('pagamento'), ('passagem'), ('trecho')) entities(entity)
LEFT JOIN judged_rows USING (entity)
GROUP BY entity
