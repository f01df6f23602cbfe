-- The live holdings total of each reconciled field.
SELECT period, portfolio_number, label AS financial_field, coalesce(sum(value), 0) AS position_total
FROM $lot_field_values
GROUP BY ALL
