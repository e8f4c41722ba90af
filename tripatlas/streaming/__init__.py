"""Structured Streaming jobs.

No job uses a watermark: trips arrive up to weeks late and some timestamps are off by years, so one faulty meter
clock would advance it past all valid trips. Results never depend on arrival order or batch boundaries.
"""
