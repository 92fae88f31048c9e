"""Time series and graph analyses of meter readings and outages."""
