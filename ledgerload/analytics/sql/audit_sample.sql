SELECT (row_number() OVER (PARTITION BY oper_date ORDER BY sha256('audit:' || posting_rk)))::INTEGER
           AS draw_no,
       *
FROM (
    SELECT DISTINCT ON (oper_date, posting_rk) * FROM typed_ft_posting_f
    WHERE oper_date IS NOT NULL AND posting_rk IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
QUALIFY draw_no <= 5
