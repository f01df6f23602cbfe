-- The reconciled fields and the holdings measure of each.
SELECT field, lower(field) AS label, measure
FROM (
    VALUES
        ('Book Value', 'book_value'),
        ('Accrued Interest - Income', 'accrued_income'),
        ('Accrued Interest - Asset', 'accrued_income'),
        ('Unrealized Gain/Loss - Income', 'unrealized_gain_loss'),
        ('Unrealized Gain/Loss - Asset', 'unrealized_gain_loss')
) AS fields (field, measure)
