WITH days AS (
    SELECT oper_date, count(*) AS n FROM typed_ft_posting_f WHERE oper_date IS NOT NULL GROUP BY 1
)
SELECT d.oper_date, d.n AS row_count,
       if(
           d.oper_date - 21 >= min(d.oper_date) OVER (),
           list_sort([coalesce(a.n, 0), coalesce(b.n, 0), coalesce(c.n, 0)])[2],
           NULL
       ) AS usual,
       CASE WHEN usual IS NULL THEN 'unknown' WHEN d.n < usual / 2 THEN 'low'
            WHEN d.n > usual * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM days d
LEFT JOIN days a ON a.oper_date = d.oper_date - 7
LEFT JOIN days b ON b.oper_date = d.oper_date - 14
LEFT JOIN days c ON c.oper_date = d.oper_date - 21
