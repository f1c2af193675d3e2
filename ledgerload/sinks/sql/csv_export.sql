SELECT concat(
    posting_rk, ',', oper_date, ',', debit_account_rk, ',', credit_account_rk, ',',
    regexp_replace(rtrim(debit_amount::VARCHAR, '0'), '\.$', '.0'), ',',
    regexp_replace(rtrim(credit_amount::VARCHAR, '0'), '\.$', '.0'), ',',
    entered_at, ',',
    if(regexp_matches(purpose, '[,"\r\n]'), '"' || replace(purpose, '"', '""') || '"', purpose)
) AS record
FROM typed_ft_posting_f
