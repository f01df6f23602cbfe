-- The summary of all portfolios over the caller's "summary_lines" and "summary_lots".
WITH booked AS (
    SELECT DISTINCT
        period,
        portfolio_number,
        portfolio_description,
        major_product,
        sum(abs(coalesce(sum(balance), 0))) OVER (
            PARTITION BY period, portfolio_number, portfolio_description, major_product
        ) AS gross
    FROM summary_lines
    WHERE financial_field IN (SELECT field FROM $reconciled_fields)
    GROUP BY period, portfolio_number, portfolio_description, major_product, financial_field
),
held AS (
    SELECT
        position_date,
        portfolio_number AS holder,
        currency,
        abs(coalesce(sum(ifrs_book_value), 0))
            + abs(coalesce(sum(accrued_income), 0))
            + abs(coalesce(sum(unrealized_gain_loss), 0)) AS worth
    FROM summary_lots
    GROUP BY ALL
)
SELECT
    period,
    portfolio_number,
    portfolio_description,
    major_product,
    coalesce(currency, '') AS currency,
    round(gross, 2) AS ledger_total,
    round(coalesce(worth, 0), 2) AS position_total,
    round(gross - coalesce(worth, 0), 2) AS difference
FROM booked
LEFT JOIN held ON position_date = period AND trim(holder, ' ') = trim(portfolio_number, ' ')
