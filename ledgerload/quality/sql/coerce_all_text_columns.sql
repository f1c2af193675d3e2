WITH detail AS (
    SELECT table_name, column_name, if(blank, NULL, raw_value) AS raw_value
    FROM feed_cells
    WHERE kind <> 'id' AND (table_name LIKE 'ft%' OR table_name LIKE 'md%')
), filled AS (
    SELECT table_name, column_name, count(raw_value) AS filled_before,
           count(*) FILTER (NOT regexp_full_match(raw_value, '-?[0-9]{1,15}(\.[0-9]{1,8})?')) > 0
               AS coerced
    FROM detail
    GROUP BY ALL
), best AS (
    SELECT table_name, column_name, count(*) AS fits,
           min(reading) AS earliest, max(reading) AS latest
    FROM detail JOIN date_readings USING (raw_value)
    GROUP BY table_name, column_name, form_no
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY fits DESC, form_no) = 1
)
SELECT table_name, column_name, coerced, filled_before,
       if(coerced, coalesce(fits, 0), filled_before) AS filled_after, earliest, latest
FROM filled LEFT JOIN best USING (table_name, column_name)
