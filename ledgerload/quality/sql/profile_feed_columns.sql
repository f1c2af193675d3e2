SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (blank) AS blank_values,
       count(*) FILTER (NOT blank AND typed_value IS NULL) AS bad_values,
       count(DISTINCT typed_value) AS distinct_values,
       max(copies) AS top_count,
       (max(length(raw_value)) FILTER (NOT blank AND kind <> 'id'))::INTEGER AS longest
FROM (
    SELECT *, count(typed_value) OVER (PARTITION BY table_name, column_name, typed_value) AS copies
    FROM feed_cells
)
GROUP BY ALL
