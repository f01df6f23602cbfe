"""Tests for the reconciliation library."""
