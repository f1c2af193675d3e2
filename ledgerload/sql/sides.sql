-- The debit and the credit side of every posting.
SELECT row_no, posting_rk, oper_date, entered_at, 'debit' AS side, debit_account_rk AS account_rk,
       credit_account_rk AS other_account_rk, debit_amount AS amount, debit_amount AS movement
FROM postings
UNION ALL
SELECT row_no, posting_rk, oper_date, entered_at, 'credit', credit_account_rk,
       debit_account_rk, credit_amount, -credit_amount
FROM postings
