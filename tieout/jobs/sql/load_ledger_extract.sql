-- The outcome and the typed values of every delivered line.
WITH checked AS (
    SELECT
        line_id,
        file_name,
        string_split(line_text, '|') AS part,
        CASE
            WHEN starts_with(line_text, 'period|') THEN 'header'
            WHEN line_text IS NULL OR len(part) <> 5 THEN 'bad_field_count'
            WHEN part[1] <> '' AND (
                NOT regexp_full_match(part[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR part[1] LIKE '0000%'
                OR try_cast(part[1] AS DATE) IS NULL
            ) THEN 'bad_period'
            WHEN NOT regexp_full_match(part[2], '[0-9]{0,18}') THEN 'bad_run_id'
            WHEN NOT regexp_full_match(part[5], '(-?[0-9]{1,14}(\.[0-9]{1,4})?)?')
                THEN 'bad_balance'
            ELSE 'loaded'
        END AS outcome
    FROM ledger_extract
)
SELECT
    line_id,
    file_name,
    outcome,
    nullif(kept[1], '')::DATE AS period,
    nullif(kept[2], '')::BIGINT AS run_id,
    nullif(kept[3], '') AS account_number,
    nullif(kept[4], '') AS major_product,
    nullif(kept[5], '')::DECIMAL(18, 4) AS balance
FROM (SELECT *, CASE WHEN outcome = 'loaded' THEN part END AS kept FROM checked)
