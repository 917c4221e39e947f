"""Ingestion of landed CSV, HTML, XML and JSON files into typed tables."""
