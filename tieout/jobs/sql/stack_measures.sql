-- The summary's holdings totals with one row per measure.
SELECT position_date, portfolio_number, currency, measure, measure_total AS total
FROM $currency_measure_totals
WHERE measure <> 'book_value'
