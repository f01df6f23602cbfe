-- Every ledger line with each of its product's rows.
SELECT * FROM ledger JOIN portfolios USING (major_product)
