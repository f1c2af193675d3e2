SELECT oper_date, debit_account_rk, credit_account_rk, debit_amount, credit_amount,
       count(DISTINCT posting_rk) AS postings,
       min(posting_rk) AS first_posting_rk, max(posting_rk) AS last_posting_rk
FROM typed_ft_posting_f
WHERE COLUMNS(* EXCLUDE (entered_at, purpose)) IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT posting_rk) > 1
