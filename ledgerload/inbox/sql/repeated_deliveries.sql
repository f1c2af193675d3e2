SELECT file_id, first(file_id) OVER copies AS first_file_id, row_number() OVER copies AS copy_no,
       (epoch_us(received_at) - epoch_us(first(received_at) OVER copies)) // 1000000
           AS delay_seconds
FROM inbox_files
WINDOW copies AS (PARTITION BY feed, office_rk, content ORDER BY received_at, file_id)
QUALIFY copy_no > 1
