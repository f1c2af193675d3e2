-- Every day with a posting or a balance.
SELECT oper_date AS day FROM typed_ft_posting_f WHERE oper_date IS NOT NULL
UNION
SELECT on_date FROM typed_ft_balance_f WHERE on_date IS NOT NULL
