"""Sensor readings: cleaning, time series and resampling."""
