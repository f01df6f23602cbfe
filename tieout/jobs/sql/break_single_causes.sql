-- The breaks that one line or one lot matches to within a cent.
SELECT
    period,
    portfolio_number,
    financial_field,
    difference,
    count(account_number) AS line_count,
    count(lot_id) AS lot_count,
    min(account_number) AS account_number,
    min(lot_id) AS lot_id
FROM (
    SELECT * FROM $break_ledger_lines
    UNION ALL BY NAME
    SELECT *
    FROM $field_breaks
    JOIN $lot_field_values USING (period, portfolio_number)
    WHERE label = lower(financial_field)
)
WHERE abs(abs(value) - abs(difference)::DECIMAL(38, 4)) < 0.01
GROUP BY ALL
