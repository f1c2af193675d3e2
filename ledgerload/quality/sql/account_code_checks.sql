SELECT account_rk, valid_from, account_number, 'number_format' AS problem
FROM typed_md_account_d
WHERE account_number IS NULL OR NOT regexp_full_match(account_number, '[0-9]{20}')
UNION ALL
SELECT account_rk, valid_from, account_number, 'unknown_ledger'
FROM typed_md_account_d a
WHERE regexp_matches(account_number, '^[0-9]{5}')
  AND NOT EXISTS (FROM md_ledger_account_s WHERE ledger_account = a.account_number[:5])
UNION ALL
SELECT account_rk, valid_from, account_number, 'currency_code'
FROM typed_md_account_d
WHERE regexp_full_match(account_number, '[0-9]{20}')
  AND currency_code IS DISTINCT FROM account_number[6:8]
UNION ALL
SELECT account_rk, valid_from, account_number, 'characteristic'
FROM typed_md_account_d
WHERE characteristic IS NULL OR characteristic NOT IN (chr(1040), chr(1055))
