WITH train_days AS (
    SELECT line_ref, train_number, aimed_day, max(delay_s) AS delay_s
    FROM calls
    WHERE delay_s IS NOT NULL AND line_ref IS NOT NULL AND train_number IS NOT NULL
    GROUP BY ALL
), late_days AS (
    SELECT *, aimed_day - row_number() OVER (
        PARTITION BY line_ref, train_number ORDER BY aimed_day)::INT AS streak
    FROM train_days WHERE delay_s >= 300
), streaks AS (
    SELECT line_ref, train_number, sum(n)::BIGINT AS n_late_days, max(n) AS longest_streak
    FROM (SELECT line_ref, train_number, streak, count(*) AS n FROM late_days GROUP BY ALL)
    GROUP BY ALL
)
SELECT line_ref, train_number, count(*) AS n_days, n_late_days, longest_streak,
       avg(delay_s) AS avg_day_delay_s
FROM train_days JOIN streaks USING (line_ref, train_number)
WHERE n_late_days >= 2
GROUP BY ALL
