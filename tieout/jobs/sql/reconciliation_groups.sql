-- Everything that each portfolio reaches through shared products.
WITH RECURSIVE reach (origin, member) AS (
    SELECT portfolio_number, portfolio_number FROM $listed_portfolios
    UNION
    SELECT origin, far.portfolio_number
    FROM reach
    JOIN portfolios AS near ON near.portfolio_number = member
    JOIN portfolios AS far USING (major_product)
    WHERE far.portfolio_number IS NOT NULL
)
SELECT
    origin AS portfolio_number,
    min(member) AS group_key,
    count(DISTINCT member) AS portfolio_count,
    count(DISTINCT major_product) AS product_count
FROM reach
JOIN portfolios ON portfolios.portfolio_number = member
GROUP BY origin
