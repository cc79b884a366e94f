"""Structured Streaming queries for continuous loads and live dashboards. They can be stopped and resumed at any point.

Every `start_` function takes a streaming DataFrame and returns the running query. By default, the query processes
all available data and stops; with `every="1 minute"`, it keeps running at that trigger interval.
"""
