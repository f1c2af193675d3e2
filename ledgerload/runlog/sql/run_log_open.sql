SELECT log_id, job, office_rk, start_time, start_message, NULL::TIMESTAMP AS end_time
FROM logged_runs
