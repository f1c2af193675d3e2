SELECT *, (
    coalesce(total_amount, 0) - coalesce(rub_amount, 0) - coalesce(val_amount, 0)
)::DECIMAL(38, 8) AS difference
FROM (
    SELECT from_date, to_date, ledger_account,
           unnest(['balance_in', 'turn_deb', 'turn_cre', 'balance_out']) AS group_name,
           unnest([balance_in_rub, turn_deb_rub, turn_cre_rub, balance_out_rub]) AS rub_amount,
           unnest([balance_in_val, turn_deb_val, turn_cre_val, balance_out_val]) AS val_amount,
           unnest([balance_in_total, turn_deb_total, turn_cre_total, balance_out_total])
               AS total_amount
    FROM dm_f101_round_f
)
WHERE difference <> 0
