WITH files AS (
    SELECT 'f101_' || coalesce(from_date::VARCHAR, 'none') || '_'
               || coalesce(to_date::VARCHAR, 'none') || '.csv' AS file_name,
           count(*) AS records,
           (SELECT string_agg(column_name, ',') FROM (DESCRIBE dm_f101_round_f))
               || chr(10) || string_agg(record, chr(10) ORDER BY record) || chr(10) AS content
    FROM form_records
    GROUP BY from_date, to_date
)
SELECT file_name, records, strlen(content) AS byte_count, sha256(content) AS sha256 FROM files
