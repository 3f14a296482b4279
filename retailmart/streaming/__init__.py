"""Structured Streaming jobs: continuous order cleaning and live monthly
revenue over arriving order headers and lines."""
