WITH one_per_start AS (
    SELECT DISTINCT ON (account_rk, valid_from) * FROM typed_md_account_d
    WHERE account_rk IS NOT NULL AND valid_from IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), cut AS (
    SELECT * REPLACE (
        least(
            valid_to,
            lead(valid_from) OVER (PARTITION BY account_rk ORDER BY valid_from) - 1,
            DATE '9999-12-31'
        ) AS valid_to
    )
    FROM one_per_start
    WHERE valid_to IS NULL OR valid_to >= valid_from
), islands AS (
    -- Adjoining equal versions have the same number of other days before them.
    SELECT *, valid_to - (sum(valid_to - valid_from + 1) OVER (
        PARTITION BY account_rk, account_number, characteristic, currency_rk, currency_code,
                     client_rk, holder_name
        ORDER BY valid_from
    ))::INTEGER AS island
    FROM cut
)
SELECT account_rk, min(valid_from) AS valid_from, max(valid_to) AS valid_to, account_number,
       characteristic, currency_rk, currency_code, client_rk, holder_name
FROM islands
GROUP BY account_rk, island, account_number, characteristic, currency_rk, currency_code, client_rk,
         holder_name
