SELECT r.log_id, office_rk, job, r.start_time, count(*) AS still_going,
       epoch_us(least(r.end_time, max(e.end_time))) - epoch_us(r.start_time) AS overlap_micros
FROM logged_runs r JOIN logged_runs e USING (office_rk, job)
WHERE r.micros > 0 AND e.micros > 0
  AND (e.start_time, e.log_id) < (r.start_time, r.log_id) AND e.end_time > r.start_time
GROUP BY r.log_id, office_rk, job, r.start_time, r.end_time
