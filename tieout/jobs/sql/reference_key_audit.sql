-- Account and portfolio rows that multiply or misclassify lines.
WITH known_fields AS (
    SELECT field FROM $reconciled_fields UNION ALL SELECT field FROM $excluded_fields
),
issues (issue, key_type, key_value, reference_count) AS (
    SELECT 'repeated_account', 'account', account_number, count(*) AS found
    FROM accounts
    GROUP BY account_number
    HAVING found > 1
    UNION ALL
    SELECT 'field_variant', 'account', account_number, count(*)
    FROM accounts
    WHERE financial_field NOT IN (FROM known_fields)
        AND lower(trim(financial_field, ' ')) IN (SELECT lower(field) FROM known_fields)
    GROUP BY account_number
    UNION ALL
    SELECT 'shared_product', 'product', major_product, count(DISTINCT portfolio_number) AS found
    FROM portfolios
    GROUP BY major_product
    HAVING found > 1
    UNION ALL
    SELECT 'repeated_mapping', 'product', major_product, count(*)
    FROM (
        SELECT major_product
        FROM portfolios
        GROUP BY major_product, portfolio_number
        HAVING count(portfolio_number) > 1
    )
    GROUP BY major_product
    UNION ALL
    SELECT 'unnumbered_portfolio', 'product', major_product, count(*)
    FROM portfolios
    WHERE portfolio_number IS NULL
    GROUP BY major_product
),
line_counts AS (
    SELECT key_type, key_value, count(*) AS lines
    FROM (
        SELECT
            unnest(['account', 'product']) AS key_type,
            unnest([account_number, major_product]) AS key_value
        FROM $latest_run_per_period
    )
    GROUP BY ALL
)
SELECT issue, key_value, reference_count, coalesce(lines, 0) AS line_count
FROM issues
LEFT JOIN line_counts USING (key_type, key_value)
WHERE key_value IS NOT NULL
