"""Incremental updates that apply the feeds to the stored model without a full rebuild.

Each feed message contains a full record, and the highest `message_id` per key takes precedence. Messages may be
duplicated or arrive out of order, so every merge produces the same table regardless of how the feed is batched.
"""
