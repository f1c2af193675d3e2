SELECT oper_date, count(*) AS row_count,
       count(*) FILTER (days <= 0) AS on_time,
       count(*) FILTER (days BETWEEN 1 AND 7) AS within_week,
       count(*) FILTER (days > 7) AS over_week,
       count(*) FILTER (days IS NULL) AS unknown_lag,
       count(*) FILTER (date_trunc('month', entered_at) > oper_date) AS after_month_end,
       max(days)::INTEGER AS max_lag
FROM (SELECT *, entered_at::DATE - oper_date AS days FROM typed_ft_posting_f)
WHERE oper_date IS NOT NULL
GROUP BY oper_date
