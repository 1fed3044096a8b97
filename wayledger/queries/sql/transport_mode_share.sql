WITH modes AS (
    SELECT min(meio_transporte) AS meio_transporte, count(*) AS legs, sum(count(*)) OVER () AS total
    FROM legs_without_ids
    WHERE meio_transporte IS NOT NULL
    GROUP BY lower(strip_accents(meio_transporte))
)
SELECT CAST(row_number() OVER (ORDER BY legs DESC, meio_transporte) AS INTEGER) AS rank_no,
    meio_transporte,
    legs AS qtd_trechos,
    -- Tenths of a percent rounded half up, less one where a tie lies just above an even tenth.
    CAST(((2000 * legs + total) // (2 * total) - CAST(2000 * legs % (4 * total) = total AS INTEGER))
         * 0.1 AS DECIMAL(4,1)) AS participacao_pct
FROM modes
