-- Equal and opposite breaks, paired in portfolio order.
WITH placed AS (
    SELECT
        *,
        abs(difference) AS amount,
        rank() OVER (PARTITION BY period, financial_field, difference ORDER BY portfolio_number)
            AS place,
        count(*) OVER (PARTITION BY period, financial_field, abs(difference)) AS group_size
    FROM $field_breaks
)
SELECT
    period,
    financial_field,
    high.portfolio_number AS over_portfolio,
    low.portfolio_number AS under_portfolio,
    amount,
    high.group_size = 2 AS is_unambiguous
FROM placed AS high
JOIN placed AS low USING (period, financial_field, amount, place)
WHERE high.difference > 0 AND low.difference < 0
