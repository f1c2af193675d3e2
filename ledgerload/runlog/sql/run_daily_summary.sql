SELECT job, run_date, runs, open_runs, reversed_runs,
       durations[(len(durations) + 1) // 2] AS median_micros,
       durations[(95 * len(durations) + 99) // 100] AS p95_micros,
       durations[-1] AS max_micros
FROM (
    SELECT job, start_time::DATE AS run_date, count(*) AS runs,
           count(*) FILTER (end_time IS NULL) AS open_runs,
           count(*) FILTER (micros < 0) AS reversed_runs,
           list(micros ORDER BY micros) FILTER (micros >= 0) AS durations
    FROM logged_runs
    GROUP BY ALL
)
