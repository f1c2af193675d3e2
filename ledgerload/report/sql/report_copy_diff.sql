WITH both_forms AS (
    SELECT 'old' AS version, * REPLACE (
        if(chapter NOT IN (FROM blanks), chapter, NULL) AS chapter,
        if(characteristic NOT IN (FROM blanks), characteristic, NULL) AS characteristic,
        if(ledger_account NOT IN (FROM blanks), ledger_account, NULL) AS ledger_account
    )
    FROM dm_f101_round_f
    UNION ALL
    SELECT 'new', * FROM typed_f101_returned
), kept AS (
    SELECT DISTINCT ON (version, from_date, to_date, ledger_account) * FROM both_forms
    WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND ledger_account IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), form_cells AS (
    FROM (
        SELECT version, from_date, to_date, ledger_account,
               COLUMNS('^(chapter|characteristic|.*_(rub|val|total))$')::VARCHAR
        FROM kept
    ) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (version, from_date, to_date, ledger_account)))
    )
)
SELECT from_date, to_date, ledger_account, column_name, 'changed' AS change_kind,
       if(column_name LIKE 'cha%', NULL, o.cell)::DECIMAL(23, 8) AS old_amount,
       if(column_name LIKE 'cha%', NULL, n.cell)::DECIMAL(23, 8) AS new_amount
FROM form_cells o JOIN form_cells n USING (from_date, to_date, ledger_account, column_name)
WHERE o.version = 'old' AND n.version = 'new' AND o.cell IS DISTINCT FROM n.cell
UNION ALL
SELECT from_date, to_date, ledger_account, '*', if(min(version) = 'old', 'dropped', 'added'),
       NULL, NULL
FROM kept
GROUP BY from_date, to_date, ledger_account
HAVING count(*) = 1
