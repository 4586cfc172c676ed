WITH judged AS (
    SELECT *,
           len(list_filter(
               json_extract(response,
                   '$.Siri.ServiceDelivery.StopMonitoringDelivery[*].MonitoredStopVisit[*]'),
               lambda v: json_type(v) = 'OBJECT')) AS n,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'error'
                WHEN response IS NULL THEN 'unreadable'
                WHEN n = 0 THEN 'empty' ELSE 'useful' END AS kind
    FROM answers
)
SELECT stop_ref, count(*) AS n_answers, count(*) FILTER (kind = 'error') AS n_errors,
       count(*) FILTER (kind = 'unreadable') AS n_unreadable,
       count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'useful') AS n_useful,
       coalesce(sum(n) FILTER (kind = 'useful'), 0)::BIGINT AS n_visits,
       max(fetched_at) FILTER (kind = 'useful') AS last_useful_at
FROM judged GROUP BY stop_ref
