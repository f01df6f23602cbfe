"""Idempotent batch jobs that maintain stored tables. Reruns and restarts don't repeat work."""
