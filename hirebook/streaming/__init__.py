"""Structured Streaming versions of the jobs; each ends equal to its batch twin."""
