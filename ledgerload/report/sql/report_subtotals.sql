WITH coded AS (
    SELECT * REPLACE (
        if(chapter NOT IN (FROM blanks), chapter, '?') AS chapter,
        if(characteristic NOT IN (FROM blanks), characteristic, '?') AS characteristic,
        if(ledger_account NOT IN (FROM blanks), ledger_account, '?') AS ledger_account
    ), unnest([0, 1, 2]) AS depth
    FROM dm_f101_round_f
    WHERE from_date IS NOT NULL AND to_date IS NOT NULL
)
SELECT from_date, to_date, characteristic, depth,
       if(depth >= 1, chapter, '*') AS chapter,
       if(depth = 2, substring(ledger_account, 1, 3), '*') AS account_group,
       sum(balance_in_total) AS balance_in_total, sum(turn_deb_total) AS turn_deb_total,
       sum(turn_cre_total) AS turn_cre_total, sum(balance_out_total) AS balance_out_total
FROM coded
GROUP BY 1, 2, 3, 4, 5, 6
