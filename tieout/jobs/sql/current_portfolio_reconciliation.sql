-- One day's summary over all runs and all live lots, listed or not.
WITH summary_lines AS $enriched_ledger, summary_lots AS $live_positions
SELECT * EXCLUDE (period) FROM $summary_rows WHERE period = DATE '2024-02-29'
