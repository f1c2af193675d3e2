SELECT valid_from, valid_to, account_number, characteristic, currency_code, holder_name
FROM md_account_d
