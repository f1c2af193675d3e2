WITH d AS (
    SELECT DISTINCT ON (deal_rk, valid_from) * FROM typed_rd_deal_info
    WHERE deal_rk IS NOT NULL AND valid_from IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), p AS (
    SELECT DISTINCT ON (product_rk, valid_from) * FROM typed_rd_product
    WHERE valid_from IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
SELECT deal_rk, d.valid_from AS deal_from, p.valid_from AS product_from, product_rk,
       greatest(d.valid_from, p.valid_from) AS from_date,
       least(d.valid_to, p.valid_to, DATE '9999-12-31') AS to_date,
       deal_sum, product_name, interest_rate
FROM d JOIN p USING (product_rk)
WHERE from_date <= to_date
