SELECT office_rk, job, runs, exp(b) AS daily_factor,
       exp(mean_y - b * mean_x + b * (last_x + 30)) AS forecast_seconds
FROM (
    SELECT office_rk, job, count(*) AS runs, avg(x) AS mean_x, avg(y) AS mean_y, max(x) AS last_x,
           if(min(x) = max(x), 0, covar_pop(x, y) / var_pop(x)) AS b
    FROM (
        SELECT office_rk, job, start_time::DATE - DATE '2024-01-01' AS x, ln(micros / 1e6) AS y
        FROM logged_runs WHERE micros > 0
    )
    GROUP BY office_rk, job
)
