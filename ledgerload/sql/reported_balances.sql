-- The latest entry for each account and day.
SELECT * FROM typed_ft_balance_f
WHERE account_rk IS NOT NULL AND on_date IS NOT NULL AND balance_out IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_rk, on_date
    ORDER BY entered_at DESC NULLS LAST, currency_rk DESC NULLS LAST, balance_out DESC
) = 1
