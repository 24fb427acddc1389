"""Structured Streaming jobs over the landing zone.

Each call processes the files that have landed since the previous call in micro-batches, then
returns. No job uses a watermark, because late-arriving data must never be dropped.
"""
