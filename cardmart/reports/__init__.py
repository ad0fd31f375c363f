"""Shared measure definitions and reports on value distribution and fraud concentration.

Each report takes a directory containing either a raw extract or a persisted star schema; see `StarSchema.open`.
"""
