"""Root cause analysis for reconciliation breaks: source rows, closing item sets and causes."""
