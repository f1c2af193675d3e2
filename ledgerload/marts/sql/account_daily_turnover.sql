SELECT account_rk, oper_date,
       coalesce(sum(amount) FILTER (side = 'debit'), 0) AS debit_amount,
       coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credit_amount,
       coalesce(sum(roubles) FILTER (side = 'debit'), 0) AS debit_roubles,
       coalesce(sum(roubles) FILTER (side = 'credit'), 0) AS credit_roubles,
       count(*) AS sides,
       count(*) - count(roubles) AS unpriced
FROM priced_sides
WHERE account_rk IS NOT NULL AND amount IS NOT NULL AND oper_date IS NOT NULL
GROUP BY account_rk, oper_date
