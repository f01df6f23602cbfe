-- The fields that stay out of the comparisons.
SELECT unnest(['Interest Income', 'Realized Gain/Loss', 'Cash']) AS field
