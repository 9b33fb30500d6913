"""Delivery, profitability and settlement reports, and the published SQL views."""
