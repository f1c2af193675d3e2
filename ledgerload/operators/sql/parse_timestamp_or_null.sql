SELECT posting_rk, oper_date, d.reading AS oper_time, entered_at, t.reading AS entered_time
FROM ft_posting_f
LEFT JOIN date_readings d ON d.raw_value = oper_date AND d.date_form = 'dd-MM-yyyy'
LEFT JOIN date_readings t ON t.raw_value = entered_at AND t.date_form = 'yyyy-MM-dd HH:mm:ss'
