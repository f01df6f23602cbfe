-- Unlinked products and portfolios whose totals agree in at least two periods.
WITH links AS (
    FROM portfolios WHERE portfolio_number IS NOT NULL AND major_product IS NOT NULL
),
booked AS (
    SELECT major_product, period, financial_field AS field, round(abs(sum(balance)), 2) AS size
    FROM $latest_run_per_period
    JOIN (SELECT DISTINCT account_number, financial_field FROM accounts) USING (account_number)
    ANTI JOIN links USING (major_product)
    WHERE major_product IS NOT NULL
    GROUP BY ALL
),
held AS (
    SELECT portfolio_number, period, field, round(abs(sum(value)), 2) AS size
    FROM $lot_field_values
    ANTI JOIN links USING (portfolio_number)
    WHERE portfolio_number IS NOT NULL
    GROUP BY ALL
)
SELECT
    major_product,
    portfolio_number,
    count(DISTINCT period) AS period_count,
    count(*) AS match_count,
    min(period) AS first_period,
    max(period) AS last_period,
    count(*) OVER (PARTITION BY major_product) = 1
        AND count(*) OVER (PARTITION BY portfolio_number) = 1 AS is_unambiguous
FROM booked
JOIN held USING (period, field, size)
WHERE size <> 0
GROUP BY major_product, portfolio_number
HAVING period_count >= 2
