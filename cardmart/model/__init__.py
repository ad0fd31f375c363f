"""The star schema: staging rules, four dimensions, the transaction fact table and two analysis tables."""
