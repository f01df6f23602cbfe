-- The latest-run ledger lines behind one portfolio's total for one field.
SELECT /*+ BROADCAST(latest) */ account_number, account_description, balance AS value
FROM $own_lines
JOIN $latest_runs AS latest USING (period, run_id)
JOIN $accounts USING (account_number)
WHERE period = $report_date AND financial_field = field
