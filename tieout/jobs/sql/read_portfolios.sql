-- The portfolio map, unchanged.
SELECT * FROM portfolios
