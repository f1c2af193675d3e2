WITH verdicts AS (
    SELECT DISTINCT column_name, raw_value,
           CASE WHEN blank THEN 'blank' WHEN typed_value IS NULL THEN 'bad' END AS verdict
    FROM feed_cells WHERE table_name = 'ft_posting_f'
)
SELECT p.*, concat_ws(
    ',',
    if(posting_rk IS NULL, 'no_id', NULL),
    if(o.verdict = 'blank', 'no_date', NULL),
    if(o.verdict = 'bad', 'bad_date', NULL),
    if(debit_account_rk IS NULL OR credit_account_rk IS NULL, 'no_account', NULL),
    if('blank' IN (d.verdict, c.verdict), 'no_amount', NULL),
    if('bad' IN (d.verdict, c.verdict), 'bad_amount', NULL),
    if(e.verdict = 'bad', 'bad_time', NULL)
) AS reasons
FROM ft_posting_f p
JOIN verdicts o ON o.column_name = 'oper_date' AND o.raw_value IS NOT DISTINCT FROM oper_date
JOIN verdicts d ON d.column_name = 'debit_amount' AND d.raw_value IS NOT DISTINCT FROM debit_amount
JOIN verdicts c
    ON c.column_name = 'credit_amount' AND c.raw_value IS NOT DISTINCT FROM credit_amount
JOIN verdicts e ON e.column_name = 'entered_at' AND e.raw_value IS NOT DISTINCT FROM entered_at
WHERE reasons <> ''
