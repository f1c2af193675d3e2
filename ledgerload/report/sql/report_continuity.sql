WITH kept AS (
    SELECT DISTINCT ON (from_date, to_date, ledger_account) * FROM dm_f101_round_f
    WHERE from_date IS NOT NULL AND to_date IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
SELECT later.ledger_account, later.from_date, later.to_date,
       earlier.from_date AS previous_from_date, earlier.balance_out_total AS previous_closing,
       later.balance_in_total AS opening,
       (coalesce(opening, 0) - coalesce(previous_closing, 0))::DECIMAL(38, 8) AS difference
FROM kept later JOIN kept earlier
    ON earlier.ledger_account = later.ledger_account AND earlier.to_date = later.from_date - 1
WHERE difference <> 0
