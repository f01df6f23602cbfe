-- One day's positions rows.
SELECT * FROM positions WHERE position_date = DATE '2024-02-29'
