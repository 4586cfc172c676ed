WITH levels AS (
    SELECT stop_name, window_start, floor(avg(delay_s))::BIGINT AS level_s
    FROM waits WHERE delay_s IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT *, list_sort(list(level_s) OVER station)[(count(*) OVER station + 1) // 2] AS usual_s
    FROM levels WINDOW station AS (PARTITION BY stop_name)
)
SELECT *, list_sort(list(abs(level_s - usual_s)) OVER station)[(count(*) OVER station + 1) // 2]
              AS spread_s
FROM usual WINDOW station AS (PARTITION BY stop_name)
QUALIFY level_s - usual_s > 120 AND level_s - usual_s > 3 * spread_s
