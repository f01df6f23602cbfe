-- Each portfolio and lower-cased field's break size at the closes where it breaks.
SELECT closes.*, portfolio_number, lower(financial_field) AS label, sum(abs(difference)) AS size
FROM $field_breaks
JOIN $closes AS closes USING (period)
GROUP BY ALL
