WITH RECURSIVE priors AS (
    SELECT deal_rk, max(prior_deal_rk) AS prior_rk
    FROM rd_deal_info WHERE deal_rk IS NOT NULL GROUP BY deal_rk
), walks AS (
    SELECT deal_rk, prior_rk, [deal_rk] AS path FROM priors
    UNION ALL
    SELECT w.deal_rk, p.prior_rk, list_append(path, p.deal_rk)
    FROM walks w JOIN priors p ON p.deal_rk = w.prior_rk
    WHERE NOT list_contains(path, p.deal_rk)
), ended AS (
    SELECT deal_rk, if(prior_rk IS NULL, 'complete', 'broken') AS status, path
    FROM walks
    WHERE prior_rk IS NULL OR prior_rk NOT IN (SELECT deal_rk FROM priors)
)
SELECT deal_rk, coalesce(status, 'loop') AS status, path[-1] AS root_deal_rk,
       len(path) - 1 AS renewals
FROM priors LEFT JOIN ended USING (deal_rk)
