WITH counts AS (
    SELECT 'silver_' || entity AS table_name,
        count(not_in_raw) AS raw_rows,
        count(*) FILTER (not_in_raw) AS orphan_rows,
        count(reason) FILTER (NOT not_in_raw) AS violating_rows
    FROM (VALUES ('viagem'), ('pagamento'), ('passagem'), ('trecho')) entities(entity)
    LEFT JOIN judged_rows USING (entity)
    GROUP BY entity
), verdicts AS (
    SELECT *, sum(violating_rows) OVER () = 0 AS published FROM counts
)
SELECT *, CASE WHEN published THEN raw_rows - orphan_rows ELSE 0 END AS stored_rows
FROM verdicts
