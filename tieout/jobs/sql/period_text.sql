-- Every ledger line with its period as text.
SELECT *, strftime(period, '%Y-%m-%d') AS date_text FROM ledger
