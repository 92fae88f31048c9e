"""Sinks that publish tables by writing new files and then pointing the catalog at them."""
