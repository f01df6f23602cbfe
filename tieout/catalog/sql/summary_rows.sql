-- The summary of all portfolios over the caller's "lines" and "lots".
WITH products AS (
    SELECT period, major_product, sum(abs(net)) AS gross
    FROM (
        SELECT period, major_product, sum(balance) AS net
        FROM lines
        JOIN $accounts USING (account_number)
        WHERE financial_field IN ($reconciled_fields)
        GROUP BY period, major_product, financial_field
    )
    GROUP BY ALL
),
listings AS (
    SELECT portfolio_number, portfolio_description, major_product, count(*) AS times_listed
    FROM $portfolios
    GROUP BY ALL
),
holdings AS (
    SELECT
        trim(portfolio_number) AS holder,
        currency,
        abs(coalesce(sum(ifrs_book_value), 0))
            + abs(coalesce(sum(accrued_income), 0))
            + abs(coalesce(sum(unrealized_gain_loss), 0)) AS held
    FROM lots
    WHERE most_recent_ind = 'Y'
    GROUP BY portfolio_number, currency
)
SELECT
    portfolio_number,
    portfolio_description,
    major_product,
    coalesce(currency, '') AS currency,
    coalesce(gross * times_listed, 0)::DECIMAL(38, 2) AS ledger_total,
    coalesce(held, 0)::DECIMAL(38, 2) AS position_total,
    (coalesce(gross * times_listed, 0) - coalesce(held, 0))::DECIMAL(38, 2) AS difference
FROM products
JOIN listings USING (major_product)
LEFT JOIN holdings ON trim(portfolio_number) = holder
