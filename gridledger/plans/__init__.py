"""Refresh pipeline stages: extracts, energy, power, events, lookups, outages and publishing."""
