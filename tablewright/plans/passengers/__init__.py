"""Passenger data: distributions, categorical encoding, free-text parsing and routes."""
