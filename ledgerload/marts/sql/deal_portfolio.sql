WITH in_force AS (
    SELECT month_end, d.*
    FROM (SELECT DISTINCT last_day(sent_on) AS month_end FROM typed_rd_deal_info)
    JOIN typed_rd_deal_info d
        ON month_end BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
    WHERE deal_rk IS NOT NULL
), winners AS (
    SELECT DISTINCT ON (month_end, deal_rk) * FROM in_force ORDER BY ALL DESC NULLS LAST
)
SELECT month_end, product_rk,
       (
           SELECT product_name FROM typed_rd_product p
           WHERE p.product_rk = w.product_rk
             AND month_end BETWEEN p.valid_from AND coalesce(p.valid_to, DATE '9999-12-31')
           ORDER BY p.valid_from DESC, p.valid_to DESC NULLS LAST, product_name DESC NULLS LAST
           LIMIT 1
       ) AS product_name,
       count(*) AS deals,
       count(DISTINCT client_rk) AS clients,
       coalesce(sum(deal_sum), 0) AS deal_sum
FROM winners w
WHERE product_rk IS NOT NULL
GROUP BY month_end, product_rk
