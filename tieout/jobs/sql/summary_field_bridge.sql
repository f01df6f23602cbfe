-- The steps from a portfolio's field differences to its summary difference.
WITH lines AS (
    SELECT * FROM $latest_enriched_ledger
    WHERE financial_field IN (SELECT field FROM $reconciled_fields)
),
parts AS (
    SELECT period, portfolio_number, abs(sum(balance)) AS by_field
    FROM lines
    GROUP BY period, portfolio_number, financial_field
    UNION ALL BY NAME
    SELECT period, portfolio_number, abs(sum(balance)) AS by_product
    FROM lines
    GROUP BY period, portfolio_number, financial_field, major_product
    UNION ALL BY NAME
    SELECT
        position_date AS period,
        portfolio_number,
        abs(sum(book_value)) AS book,
        abs(sum(ifrs_book_value)) AS ifrs,
        abs(sum(accrued_income)) AS accrued,
        abs(sum(unrealized_gain_loss)) AS unrealized
    FROM $live_positions
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        position_date AS period,
        portfolio_number,
        unnest([
            abs(sum(ifrs_book_value)), abs(sum(accrued_income)), abs(sum(unrealized_gain_loss))
        ]) AS by_currency
    FROM $live_positions
    GROUP BY position_date, portfolio_number, currency
),
totals AS (
    SELECT period, portfolio_number, coalesce(sum(COLUMNS(* EXCLUDE (period, portfolio_number))), 0)
    FROM (SELECT period, portfolio_number FROM $latest_runs, $listed_portfolios)
    LEFT JOIN parts USING (period, portfolio_number)
    GROUP BY period, portfolio_number
)
SELECT
    period,
    portfolio_number,
    by_field - book - 2 * accrued - 2 * unrealized AS field_difference,
    book - ifrs AS basis_effect,
    accrued + unrealized AS double_count_effect,
    by_product - by_field AS product_effect,
    ifrs + accrued + unrealized - by_currency AS currency_effect,
    by_product - by_currency AS summary_difference
FROM totals
