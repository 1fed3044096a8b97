SELECT table_name, column_name,
    count(raw_cells.column_name) AS row_count,
    row_count - count(text) AS null_rows,
    count(*) FILTER (trim(text, ' ') = '') AS blank_rows,
    count(*) FILTER (lower(strip_accents(trim(text, ' '))) = 'invalido') AS placeholder_rows,
    (null_rows + blank_rows) / nullif(row_count, 0) AS missing_rate,
    placeholder_rows / nullif(row_count, 0) AS placeholder_rate,
    CAST(max(length(text)) AS INTEGER) AS max_length
FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY table_name, column_name
