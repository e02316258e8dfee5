"""Incremental jobs that survive restarts."""
