"""Expose the reports as views and table functions for SQL users."""
