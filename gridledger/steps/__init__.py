"""Individual refresh transformations, run in isolation to trace a suspect value to its origin.

Each step calls the same functions as the refresh and returns inputs alongside outputs.
"""
