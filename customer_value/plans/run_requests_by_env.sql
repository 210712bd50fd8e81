-- Triggers per environment, dataset and kind, by whether the run date is a real YYYY-MM-DD date.
WITH r AS (
    SELECT DISTINCT request_id, env, dataset, trigger,
           coalesce(regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_strptime(run_date, '%Y-%m-%d') IS NOT NULL, false) AS valid
    FROM run_requests
)
SELECT env, dataset, trigger,
       count(*) FILTER (WHERE valid) AS accepted,
       count(*) FILTER (WHERE NOT valid) AS rejected
FROM r GROUP BY env, dataset, trigger
