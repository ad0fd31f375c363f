"""Structured Streaming jobs that incrementally update tables from the feeds.

A correction or fraud label can arrive weeks late and must still retract the previous version's contribution. No
watermark can bound that delay, so the jobs keep their state in tables rather than in Spark's state store.
"""
