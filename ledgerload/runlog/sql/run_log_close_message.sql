SELECT log_id, start_time, start_message, end_time, end_message
FROM logged_runs
WHERE job IN ('export', 'import')
