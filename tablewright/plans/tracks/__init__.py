"""Tracks as 2D paths."""
