SELECT log_id, start_time, end_time, start_message AS message FROM logged_runs WHERE job = 'load'
