"""Spark ML models for classifying accounts and for ranking and clustering breaks."""
