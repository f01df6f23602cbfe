-- The positions rows of listed portfolios.
SELECT * FROM positions WHERE portfolio_number IN $listed_portfolios
