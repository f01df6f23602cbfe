-- Each product's reconciled fields, added without their signs, in every run.
SELECT period, run_id, major_product, coalesce(sum(abs(net)), 0) AS balance
FROM (
    SELECT period, run_id, major_product, financial_field, sum(balance) AS net
    FROM $include_fields
    GROUP BY ALL
)
GROUP BY ALL
