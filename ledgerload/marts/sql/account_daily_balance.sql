WITH anchored AS (
    SELECT a.account_rk, a.day, a.sign, a.rate, r.on_date AS reported_on, r.balance_out AS reported
    FROM accounts_by_day a
    ASOF JOIN reported_balances r ON a.account_rk = r.account_rk AND a.day >= r.on_date
    WHERE a.sign IS NOT NULL AND a.day IN (SELECT oper_date FROM postings)
), moves AS (
    SELECT account_rk, oper_date, sum(movement) AS movement FROM sides GROUP BY ALL
), rolled AS (
    SELECT a.account_rk, day, reported_on, rate,
           reported + sign * coalesce(sum(movement), 0) AS balance
    FROM anchored a
    LEFT JOIN moves m
        ON m.account_rk = a.account_rk AND oper_date > reported_on AND oper_date <= day
    GROUP BY a.account_rk, day, reported_on, rate, reported, sign
)
SELECT account_rk, day AS on_date, reported_on, balance::DECIMAL(38, 8) AS balance_out,
       round(balance * rate, 8)::DECIMAL(38, 8) AS balance_roubles
FROM rolled
