WITH months AS (
    SELECT DISTINCT date_trunc('month', oper_date)::DATE AS from_date,
           last_day(oper_date) AS to_date
    FROM postings WHERE oper_date IS NOT NULL
), valued AS (
    SELECT on_date, ledger_account, is_rouble, round(balance_out * rate, 8) AS roubles
    FROM reported_balances b JOIN accounts_by_day a ON a.account_rk = b.account_rk AND day = on_date
), items AS (
    SELECT months.*, 'in' AS grp, ledger_account, is_rouble, roubles
    FROM months JOIN valued ON on_date = from_date - 1
    UNION ALL
    SELECT months.*, 'out', ledger_account, is_rouble, roubles
    FROM months JOIN valued ON on_date = to_date
    UNION ALL
    SELECT months.*, side, ledger_account, is_rouble, roubles
    FROM months JOIN priced_sides ON oper_date BETWEEN from_date AND to_date
), figures AS (
    SELECT from_date, to_date, ledger_account,
           coalesce(sum(roubles) FILTER (grp = 'in' AND is_rouble), 0) AS balance_in_rub,
           coalesce(sum(roubles) FILTER (grp = 'in' AND NOT is_rouble), 0) AS balance_in_val,
           sum(roubles) FILTER (grp = 'in') AS balance_in_total,
           coalesce(sum(roubles) FILTER (grp = 'debit' AND is_rouble), 0) AS turn_deb_rub,
           coalesce(sum(roubles) FILTER (grp = 'debit' AND NOT is_rouble), 0) AS turn_deb_val,
           sum(roubles) FILTER (grp = 'debit') AS turn_deb_total,
           coalesce(sum(roubles) FILTER (grp = 'credit' AND is_rouble), 0) AS turn_cre_rub,
           coalesce(sum(roubles) FILTER (grp = 'credit' AND NOT is_rouble), 0) AS turn_cre_val,
           sum(roubles) FILTER (grp = 'credit') AS turn_cre_total,
           coalesce(sum(roubles) FILTER (grp = 'out' AND is_rouble), 0) AS balance_out_rub,
           coalesce(sum(roubles) FILTER (grp = 'out' AND NOT is_rouble), 0) AS balance_out_val,
           sum(roubles) FILTER (grp = 'out') AS balance_out_total
    FROM items
    WHERE ledger_account IS NOT NULL AND roubles IS NOT NULL
    GROUP BY ALL
), chart AS (
    SELECT DISTINCT ON (to_date, ledger_account) to_date, l.*
    FROM months JOIN typed_md_ledger_account_s l
        ON to_date BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
    ORDER BY ALL DESC NULLS LAST
)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       figures.* EXCLUDE (from_date, to_date, ledger_account)
FROM figures LEFT JOIN chart USING (to_date, ledger_account)
