-- One period's ledger lines.
SELECT * FROM ledger WHERE period = DATE '2024-02-29'
