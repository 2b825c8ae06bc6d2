"""Logical plans of the warehouse: star builders, reports, checks and analyses."""
