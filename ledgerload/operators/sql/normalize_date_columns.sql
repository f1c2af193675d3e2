WITH filled AS (
    SELECT column_name, raw_value, count(*) OVER (PARTITION BY column_name) AS filled
    FROM feed_cells WHERE table_name = 'ft_balance_f' AND NOT blank
), best AS (
    SELECT column_name, form_no
    FROM filled JOIN date_readings USING (raw_value)
    GROUP BY column_name, form_no, filled
    HAVING count(*) * 10 >= filled * 9
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, form_no) = 1
), shown AS (
    SELECT DISTINCT column_name, raw_value,
           if(form_no IS NULL, raw_value, strftime(reading, '%Y-%m-%d %H:%M:%S')) AS text
    FROM filled LEFT JOIN best USING (column_name)
    LEFT JOIN date_readings USING (raw_value, form_no)
)
SELECT account_rk, d.text AS on_date, currency_rk, b.text AS balance_out, e.text AS entered_at
FROM ft_balance_f f
LEFT JOIN shown d ON d.column_name = 'on_date' AND d.raw_value = f.on_date
LEFT JOIN shown b ON b.column_name = 'balance_out' AND b.raw_value = f.balance_out
LEFT JOIN shown e ON e.column_name = 'entered_at' AND e.raw_value = f.entered_at
