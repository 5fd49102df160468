"""Reusable DataFrame operators for the jobs, analyses and models."""
