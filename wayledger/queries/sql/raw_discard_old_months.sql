SELECT table_name, ref_month, row_count AS rows_before,
    CASE WHEN ref_month = 'unknown' OR ref_month >= '2025-03' THEN row_count ELSE 0 END
        AS rows_after
FROM raw_partition_by_month
