WITH keyed AS (
    SELECT 'ft_posting_f' AS table_name, posting_rk::VARCHAR AS key_text,
           count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM typed_ft_posting_f t GROUP BY ALL
    UNION ALL
    SELECT 'ft_balance_f', account_rk || '|' || on_date, count(*), count(DISTINCT t)
    FROM typed_ft_balance_f t GROUP BY ALL
    UNION ALL
    SELECT 'md_account_d', account_rk || '|' || valid_from, count(*), count(DISTINCT t)
    FROM typed_md_account_d t GROUP BY ALL
    UNION ALL
    SELECT 'md_currency_d', currency_rk || '|' || valid_from, count(*), count(DISTINCT t)
    FROM typed_md_currency_d t GROUP BY ALL
    UNION ALL
    SELECT 'md_exchange_rate_d', currency_rk || '|' || valid_from, count(*), count(DISTINCT t)
    FROM typed_md_exchange_rate_d t GROUP BY ALL
    UNION ALL
    SELECT 'md_ledger_account_s', ledger_account || '|' || valid_from, count(*), count(DISTINCT t)
    FROM typed_md_ledger_account_s t GROUP BY ALL
    UNION ALL
    SELECT 'rd_deal_info', deal_rk || '|' || valid_from, count(*), count(DISTINCT t)
    FROM typed_rd_deal_info t GROUP BY ALL
    UNION ALL
    SELECT 'rd_product', product_rk || '|' || valid_from, count(*), count(DISTINCT t)
    FROM typed_rd_product t GROUP BY ALL
    UNION ALL
    SELECT 'f101_returned', from_date || '|' || to_date || '|' || ledger_account, count(*),
           count(DISTINCT t)
    FROM typed_f101_returned t GROUP BY ALL
)
SELECT * FROM keyed WHERE key_text IS NOT NULL AND row_count > 1
