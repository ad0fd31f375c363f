"""Iterative algorithms: scoring models, customer clustering, risk relativities and linked-card detection."""
