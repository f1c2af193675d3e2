WITH pairs AS (
    SELECT account_rk, on_date, balance_out AS reported,
           lag(on_date) OVER reports AS previous_date, lag(balance_out) OVER reports AS previous
    FROM reported_balances
    WINDOW reports AS (PARTITION BY account_rk ORDER BY on_date)
    QUALIFY previous_date IS NOT NULL
), summed AS (
    SELECT p.*,
           coalesce(sum(amount) FILTER (side = 'debit'), 0) AS debit_sum,
           coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credit_sum
    FROM pairs p
    LEFT JOIN sides s
        ON s.account_rk = p.account_rk AND oper_date > previous_date AND oper_date <= on_date
    GROUP BY ALL
)
SELECT s.account_rk, on_date, previous_date, debit_sum, credit_sum,
       previous + sign * (debit_sum - credit_sum) AS expected, reported,
       reported - expected AS difference
FROM summed s LEFT JOIN accounts_by_day a ON a.account_rk = s.account_rk AND a.day = s.on_date
WHERE difference IS DISTINCT FROM 0
