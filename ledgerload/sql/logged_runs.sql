-- Each run's earliest start and latest end.
WITH starts AS (
    SELECT * FROM run_events WHERE phase = 'start'
    QUALIFY row_number() OVER (
        PARTITION BY log_id ORDER BY logged_at, job, office_rk, message NULLS FIRST
    ) = 1
), ends AS (
    SELECT * FROM run_events WHERE phase = 'end'
    QUALIFY row_number() OVER (
        PARTITION BY log_id ORDER BY logged_at DESC, message DESC NULLS LAST
    ) = 1
)
SELECT log_id, s.job, s.office_rk, s.logged_at AS start_time, s.message AS start_message,
       e.logged_at AS end_time, e.message AS end_message,
       epoch_us(e.logged_at) - epoch_us(s.logged_at) AS micros
FROM starts s LEFT JOIN ends e USING (log_id)
