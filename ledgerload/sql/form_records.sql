-- The stored form's rows as exported records.
SELECT from_date, to_date, concat_ws(
    ',',
    coalesce(from_date::VARCHAR, ''),
    coalesce(to_date::VARCHAR, ''),
    array_to_string([
        CASE WHEN regexp_matches(t, '[,"\r\n]') THEN '"' || replace(t, '"', '""') || '"'
             ELSE coalesce(t, '') END
        FOR t IN [chapter, ledger_account, characteristic]
    ], ','),
    array_to_string([
        coalesce(regexp_replace(rtrim(a::VARCHAR, '0'), '\.$', '.0'), '')
        FOR a IN amounts
    ], ',')
) AS record
FROM (SELECT *, list_value(*COLUMNS('_(rub|val|total)$')) AS amounts FROM dm_f101_round_f)
