-- Rows appended per export run against the order rows loaded by its start.
WITH files AS (SELECT DISTINCT * FROM export_files),
runs AS (
    SELECT export_table, started_at,
           CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS appended_rows,
           count(*) FILTER (WHERE n_rows IS NULL) AS uncommitted_files
    FROM files GROUP BY export_table, started_at
),
starts AS (SELECT DISTINCT started_at FROM runs),
loaded AS (
    SELECT started_at, count(o.loaded_at) AS source_rows
    FROM starts LEFT JOIN order_summary o ON o.loaded_at <= started_at
    GROUP BY started_at
)
SELECT export_table, started_at, source_rows, appended_rows, uncommitted_files,
       CASE WHEN appended_rows < source_rows THEN 'partial'
            WHEN appended_rows = source_rows THEN 'complete' ELSE 'surplus' END AS outcome
FROM runs JOIN loaded USING (started_at)
