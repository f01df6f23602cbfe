-- Each portfolio number of the map, once.
SELECT DISTINCT portfolio_number FROM portfolios WHERE portfolio_number IS NOT NULL
