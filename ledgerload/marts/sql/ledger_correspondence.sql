SELECT date_trunc('month', oper_date)::DATE AS month_start,
       coalesce(debit_ledger, '?') AS debit_ledger,
       coalesce(credit_ledger, '?') AS credit_ledger,
       count(*) AS postings,
       coalesce(sum(debit_roubles), 0) AS roubles,
       count(*) - count(debit_roubles) AS unpriced
FROM priced_postings
WHERE oper_date IS NOT NULL
GROUP BY 1, 2, 3
