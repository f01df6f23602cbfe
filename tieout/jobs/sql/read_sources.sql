-- How complete each column is. One marker row per column keeps the columns of an empty table.
WITH cells AS (
    SELECT 'ledger' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ledger UNION ALL BY NAME SELECT true AS marker)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE marker)))
    UNION ALL
    SELECT 'positions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM positions UNION ALL BY NAME SELECT true AS marker)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE marker)))
    UNION ALL
    SELECT 'accounts', *
    FROM (SELECT * FROM accounts UNION ALL BY NAME SELECT true AS marker)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE marker)))
    UNION ALL
    SELECT 'portfolios', *
    FROM (SELECT * FROM portfolios UNION ALL BY NAME SELECT true AS marker)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE marker)))
)
SELECT
    table_name,
    column_name,
    count(*) - 1 AS row_count,
    count(*) - count(cell) - 1 AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count
FROM cells
GROUP BY table_name, column_name
