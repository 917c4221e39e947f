"""Quarterly macroeconomic indicators by area, and their revisions."""
