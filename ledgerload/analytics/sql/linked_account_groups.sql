WITH RECURSIVE links AS (
    SELECT account_rk, other_account_rk FROM sides
    WHERE account_rk <> other_account_rk
    GROUP BY ALL
    HAVING count(DISTINCT oper_date) >= 3
), hubs AS (
    SELECT account_rk FROM links GROUP BY account_rk HAVING count(*) > 20
), kept AS (
    SELECT * FROM links WHERE account_rk NOT IN (FROM hubs) AND other_account_rk NOT IN (FROM hubs)
), reach AS (
    SELECT account_rk AS origin, account_rk FROM kept
    GROUP BY account_rk
    HAVING account_rk < min(other_account_rk)
    UNION
    SELECT origin, other_account_rk FROM reach JOIN kept USING (account_rk)
)
SELECT account_rk, min(origin) AS group_rk, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY account_rk
