-- Tied, empty and broken rows per period and field, and per period.
SELECT
    period,
    label AS financial_field,
    count(*) FILTER (difference = 0 AND (ledger_total <> 0 OR position_total <> 0)) AS tied_count,
    count(*) FILTER (ledger_total = 0 AND position_total = 0) AS empty_count,
    count(*) FILTER (difference <> 0) AS break_count,
    count(*) FILTER (difference <> 0 AND (ledger_total = 0) <> (position_total = 0))
        AS one_sided_count,
    sum(difference) AS net_difference,
    sum(abs(difference)) AS gross_difference,
    tied_count / nullif(tied_count + break_count, 0) AS tie_rate
FROM (SELECT *, lower(financial_field) AS label FROM $field_reconciliation_history)
GROUP BY period, ROLLUP (label)
