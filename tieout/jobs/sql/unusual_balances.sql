-- Totals more than ten median absolute deviations from their series' median.
WITH observations AS (
    SELECT
        period,
        account_number,
        major_product,
        sum(balance) AS total_balance,
        median(total_balance::DECIMAL(38, 6)) OVER series AS middle,
        count(*) OVER series AS observed
    FROM $latest_run_per_period
    WHERE account_number IS NOT NULL AND major_product IS NOT NULL AND balance IS NOT NULL
    GROUP BY period, account_number, major_product
    WINDOW series AS (PARTITION BY account_number, major_product)
),
distances AS (
    SELECT
        *,
        total_balance::DECIMAL(38, 6) - middle AS distance,
        median(abs(distance)) OVER (PARTITION BY account_number, major_product) AS spread
    FROM observations
)
SELECT
    period,
    account_number,
    major_product,
    total_balance,
    middle::DOUBLE AS median_balance,
    distance::DOUBLE / spread::DOUBLE AS score
FROM distances
WHERE observed >= 6 AND spread > 0 AND abs(distance) > 10 * spread
