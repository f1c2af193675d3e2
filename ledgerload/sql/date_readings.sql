-- Each distinct text of the feeds under every known date form that it fits.
WITH texts AS (
    SELECT DISTINCT raw_value FROM feed_cells WHERE length(raw_value) IN (10, 19)
), tried (raw_value, form_no, date_form, reading) AS (
    SELECT raw_value, 1, 'yyyy-MM-dd', try_strptime(raw_value, '%Y-%m-%d') AS reading
    FROM texts WHERE strftime(reading, '%Y-%m-%d') = raw_value
    UNION ALL
    SELECT raw_value, 2, 'yyyy-MM-dd HH:mm:ss', try_strptime(raw_value, '%Y-%m-%d %H:%M:%S')
        AS reading
    FROM texts WHERE strftime(reading, '%Y-%m-%d %H:%M:%S') = raw_value
    UNION ALL
    SELECT raw_value, 3, 'dd.MM.yyyy', try_strptime(raw_value, '%d.%m.%Y') AS reading
    FROM texts WHERE strftime(reading, '%d.%m.%Y') = raw_value
    UNION ALL
    SELECT raw_value, 4, 'dd-MM-yyyy', try_strptime(raw_value, '%d-%m-%Y') AS reading
    FROM texts WHERE strftime(reading, '%d-%m-%Y') = raw_value
    UNION ALL
    SELECT raw_value, 5, 'MM.dd.yyyy', try_strptime(raw_value, '%m.%d.%Y') AS reading
    FROM texts WHERE strftime(reading, '%m.%d.%Y') = raw_value
)
SELECT * FROM tried WHERE year(reading) BETWEEN 1 AND 9999
