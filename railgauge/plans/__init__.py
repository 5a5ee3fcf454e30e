"""Logical plans shared by jobs, streams and reports: readings, facts, episodes and arrivals."""
