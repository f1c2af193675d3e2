SELECT side, account_rk, count(*) AS estimate
FROM sides
WHERE account_rk IS NOT NULL
GROUP BY side, account_rk
QUALIFY estimate * 100 >= sum(count(*)) OVER (PARTITION BY side)
