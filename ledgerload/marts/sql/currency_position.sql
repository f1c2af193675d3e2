SELECT on_date, a.currency_rk,
       (
           SELECT letter_code FROM typed_md_currency_d c
           WHERE c.currency_rk = a.currency_rk
             AND on_date BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
           ORDER BY valid_from DESC, valid_to DESC NULLS LAST, currency_code DESC NULLS LAST,
                    letter_code DESC NULLS LAST
           LIMIT 1
       ) AS letter_code,
       count(*) AS accounts,
       coalesce(sum(balance_out) FILTER (sign = 1), 0) AS assets,
       coalesce(sum(balance_out) FILTER (sign = -1), 0) AS liabilities,
       coalesce(sum(sign * round(balance_out * rate, 8)), 0) AS net_roubles,
       count(*) - count(rate) AS unpriced
FROM reported_balances b JOIN accounts_by_day a ON a.account_rk = b.account_rk AND a.day = on_date
WHERE sign IS NOT NULL AND a.currency_rk IS NOT NULL
GROUP BY on_date, a.currency_rk
