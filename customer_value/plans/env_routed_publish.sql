-- Snapshot schema and export table for each environment and dataset that requested runs.
SELECT DISTINCT env, dataset,
       CASE WHEN dataset = 'main' THEN 'biz_rfm' ELSE 'biz_rfm__' || dataset END AS snapshot_schema,
       CASE WHEN env = 'prod' THEN 'rfm' ELSE 'rfm_' || env END AS export_table
FROM run_requests
