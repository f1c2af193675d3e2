WITH stretches AS (
    SELECT office_rk, job, day + 1 AS first_day,
           lead(day) OVER (PARTITION BY office_rk, job ORDER BY day) - 1 AS last_day
    FROM (
        SELECT DISTINCT office_rk, job, start_time::DATE AS day
        FROM logged_runs WHERE end_time IS NOT NULL
    )
    QUALIFY first_day <= last_day
)
SELECT *, (last_day - first_day + 1)::INTEGER AS missed_days,
       (
           SELECT count(*) FROM logged_runs r
           WHERE r.office_rk = s.office_rk AND r.job = s.job
             AND start_time::DATE BETWEEN first_day AND last_day
       ) AS open_runs
FROM stretches s
