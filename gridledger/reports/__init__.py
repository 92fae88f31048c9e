"""Reliability reports. Events are pre-aggregated before window functions and rankings run."""
