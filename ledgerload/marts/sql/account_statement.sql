SELECT account_rk, row_number() OVER booked AS line_no, oper_date, posting_rk, other_account_rk,
       movement, sum(movement) OVER booked AS running_net
FROM sides
WHERE account_rk IS NOT NULL AND amount IS NOT NULL AND oper_date IS NOT NULL
WINDOW booked AS (
    PARTITION BY account_rk
    ORDER BY oper_date, entered_at NULLS FIRST, posting_rk NULLS FIRST, movement,
             other_account_rk NULLS FIRST
    ROWS UNBOUNDED PRECEDING
)
