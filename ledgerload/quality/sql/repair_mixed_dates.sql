SELECT table_name, column_name, raw_value, row_count,
       arg_min(reading::DATE, form_no) AS repaired, count(DISTINCT reading::DATE) > 1 AS ambiguous
FROM (
    SELECT table_name, column_name, raw_value, count(*) AS row_count
    FROM feed_cells
    WHERE kind = 'date' AND NOT blank AND typed_value IS NULL
    GROUP BY ALL
) LEFT JOIN date_readings USING (raw_value)
GROUP BY ALL
