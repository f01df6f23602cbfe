-- The break size at the nearest rank of each percent point, per period and field.
SELECT
    period,
    financial_field,
    percent_point,
    len(sizes) AS break_count,
    sizes[(len(sizes) * percent_point + 99) // 100] AS size_estimate
FROM (
    SELECT period, lower(financial_field), list_sort(list(abs(difference)))
    FROM $field_breaks
    GROUP BY ALL
) AS fields (period, financial_field, sizes),
    unnest([50, 90, 99]) AS points (percent_point)
