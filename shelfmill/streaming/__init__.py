"""Streaming jobs that update tables incrementally as log files arrive.

Each stream commits only the rows affected by a micro-batch, under its batch ID. Results do not depend on
arrival order, duplicate rows, batch boundaries or restarts, and late data is not dropped.
"""
