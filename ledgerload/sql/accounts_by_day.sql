-- Each account's version in force on each known day, with its rate to the rouble.
WITH account_days AS (
    SELECT day, a.*
    FROM known_days JOIN typed_md_account_d a
        ON day BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
    QUALIFY row_number() OVER (
        PARTITION BY account_rk, day
        ORDER BY valid_from DESC, valid_to DESC NULLS LAST, account_number DESC NULLS LAST,
                 characteristic DESC NULLS LAST, currency_rk DESC NULLS LAST,
                 currency_code DESC NULLS LAST
    ) = 1
), rate_days AS (
    SELECT day, currency_rk, rate
    FROM known_days JOIN typed_md_exchange_rate_d
        ON day BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
    QUALIFY row_number() OVER (
        PARTITION BY currency_rk, day
        ORDER BY valid_from DESC, valid_to DESC NULLS LAST, rate DESC NULLS LAST
    ) = 1
)
SELECT account_rk, day, currency_rk,
       nullif(regexp_extract(account_number, '^[0-9]{5}'), '') AS ledger_account,
       CASE characteristic WHEN chr(1040) THEN 1 WHEN chr(1055) THEN -1 END AS sign,
       coalesce(currency_code = '810', false) AS is_rouble,
       CASE WHEN currency_code = '810' THEN 1 ELSE rate END::DECIMAL(14, 8) AS rate
FROM account_days LEFT JOIN rate_days USING (day, currency_rk)
