"""Reusable column expressions that define the business rules for report data."""
