-- Every side with its account's terms and its rouble value on the booking day.
SELECT s.*, a.ledger_account, a.is_rouble, round(s.amount * a.rate, 8) AS roubles
FROM sides s LEFT JOIN accounts_by_day a ON a.account_rk = s.account_rk AND a.day = s.oper_date
