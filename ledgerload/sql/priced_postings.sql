-- Every posting with the ledger account and rouble value of both sides.
SELECT d.posting_rk, d.oper_date, d.account_rk AS debit_account_rk,
       c.account_rk AS credit_account_rk,
       d.ledger_account AS debit_ledger, c.ledger_account AS credit_ledger,
       d.roubles::DECIMAL(38, 8) AS debit_roubles, c.roubles::DECIMAL(38, 8) AS credit_roubles
FROM priced_sides d JOIN priced_sides c USING (row_no)
WHERE d.side = 'debit' AND c.side = 'credit'
