SELECT oper_date,
       count(*) FILTER (is_priced) AS priced,
       count(*) FILTER (NOT is_priced) AS unpriced,
       coalesce(sum(debit_roubles) FILTER (is_priced), 0) AS debit_roubles,
       coalesce(sum(credit_roubles) FILTER (is_priced), 0) AS credit_roubles,
       coalesce(sum(debit_roubles - credit_roubles), 0) AS difference,
       count(*) FILTER (abs(debit_roubles - credit_roubles) > 1) AS unbalanced
FROM (
    SELECT *, debit_roubles IS NOT NULL AND credit_roubles IS NOT NULL AS is_priced
    FROM priced_postings WHERE oper_date IS NOT NULL
)
GROUP BY oper_date
