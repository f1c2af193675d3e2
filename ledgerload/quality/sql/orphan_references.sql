WITH pointers (table_name, column_name, missing_rk, target) AS (
    SELECT 'ft_posting_f', 'debit_account_rk', debit_account_rk, 'account' FROM ft_posting_f
    UNION ALL SELECT 'ft_posting_f', 'credit_account_rk', credit_account_rk, 'account'
    FROM ft_posting_f
    UNION ALL SELECT 'ft_balance_f', 'account_rk', account_rk, 'account' FROM ft_balance_f
    UNION ALL SELECT 'rd_deal_info', 'account_rk', account_rk, 'account' FROM rd_deal_info
    UNION ALL SELECT 'ft_balance_f', 'currency_rk', currency_rk, 'currency' FROM ft_balance_f
    UNION ALL SELECT 'md_account_d', 'currency_rk', currency_rk, 'currency' FROM md_account_d
    UNION ALL SELECT 'md_exchange_rate_d', 'currency_rk', currency_rk, 'currency'
    FROM md_exchange_rate_d
    UNION ALL SELECT 'rd_deal_info', 'product_rk', product_rk, 'product' FROM rd_deal_info
    UNION ALL SELECT 'rd_deal_info', 'prior_deal_rk', prior_deal_rk, 'deal' FROM rd_deal_info
), known (missing_rk, target) AS (
    SELECT account_rk, 'account' FROM md_account_d
    UNION SELECT currency_rk, 'currency' FROM md_currency_d
    UNION SELECT product_rk, 'product' FROM rd_product
    UNION SELECT deal_rk, 'deal' FROM rd_deal_info
)
SELECT table_name, column_name, missing_rk, count(*) AS row_count
FROM pointers ANTI JOIN known USING (missing_rk, target)
WHERE missing_rk IS NOT NULL
GROUP BY ALL
