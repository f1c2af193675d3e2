WITH versions (table_name, key_text, valid_from, valid_to) AS (
    SELECT 'md_account_d', account_rk::VARCHAR, valid_from, valid_to FROM typed_md_account_d
    UNION ALL
    SELECT 'md_currency_d', currency_rk::VARCHAR, valid_from, valid_to FROM typed_md_currency_d
    UNION ALL
    SELECT 'md_exchange_rate_d', currency_rk::VARCHAR, valid_from, valid_to
    FROM typed_md_exchange_rate_d
    UNION ALL
    SELECT 'md_ledger_account_s', ledger_account, valid_from, valid_to
    FROM typed_md_ledger_account_s
    UNION ALL
    SELECT 'rd_deal_info', deal_rk::VARCHAR, valid_from, valid_to FROM typed_rd_deal_info
    UNION ALL
    SELECT 'rd_product', product_rk::VARCHAR, valid_from, valid_to FROM typed_rd_product
), spans AS (
    SELECT DISTINCT * REPLACE (coalesce(valid_to, DATE '9999-12-31') AS valid_to) FROM versions
), reached AS (
    SELECT *, max(valid_to) OVER (
        PARTITION BY table_name, key_text ORDER BY valid_from, valid_to
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM spans
    WHERE key_text IS NOT NULL AND valid_from <= valid_to
)
SELECT * EXCLUDE (reach),
       if(valid_from > reach, 'gap', 'overlap') AS problem,
       CASE WHEN valid_from > reach THEN valid_from - reach - 1
            ELSE least(valid_to, reach) - valid_from + 1 END::INTEGER AS day_count
FROM reached
WHERE valid_from <> reach + 1
