-- Keys in use that nothing lists, with the listed keys of the same plain form.
WITH keys AS (
    SELECT *, ltrim(upper(regexp_replace(key, '[^A-Za-z0-9]', '', 'g')), '0') AS plain
    FROM (
        SELECT 'account', account_number, period, false FROM ledger
        UNION ALL SELECT 'product', major_product, period, false FROM ledger
        UNION ALL SELECT 'portfolio', portfolio_number, position_date, false FROM positions
        UNION ALL SELECT 'account', account_number, NULL, true FROM accounts
        UNION ALL SELECT 'product', major_product, NULL, true FROM portfolios
        UNION ALL SELECT 'portfolio', portfolio_number, NULL, true FROM portfolios
    ) AS keys (key_type, key, day, is_listed)
    WHERE key IS NOT NULL
)
SELECT
    key_type,
    key AS raw_key,
    row_count,
    first_date,
    last_date,
    coalesce(len(candidates), 0) AS candidate_count,
    CASE WHEN candidate_count = 1 THEN candidates[1] END AS suggested_key
FROM (
    SELECT
        key_type,
        key,
        plain,
        count(*) AS row_count,
        min(day) AS first_date,
        max(day) AS last_date
    FROM keys
    GROUP BY ALL
    HAVING NOT bool_or(is_listed)
)
LEFT JOIN (
    SELECT key_type, plain, list(DISTINCT key) AS candidates
    FROM keys
    WHERE is_listed AND plain <> ''
    GROUP BY ALL
) USING (key_type, plain)
