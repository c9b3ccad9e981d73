"""Structured Streaming jobs: archives, running totals, sliding top-k and alarms over live input."""
