SELECT table_name, column_name,
       CASE WHEN raw_value IS NULL THEN '(null)' WHEN raw_value = '' THEN '(empty)'
            ELSE raw_value END AS token,
       count(*) AS row_count
FROM feed_cells
WHERE blank AND kind <> 'id'
GROUP BY ALL
