-- The base64 success payload of each stored run date.
SELECT meta_created_at AS run_date,
       to_base64(encode('{"run_date":"' || strftime(meta_created_at, '%Y-%m-%d') || '","status":"success"}')) AS data
FROM (SELECT DISTINCT meta_created_at FROM rfm_snapshots)
