"""Engagement and data quality analytics, implemented as DataFrame transformations.

``receipts`` and ``opens`` are current tables, deduplicated by ID. ``raw_receipts`` and
``raw_opens`` contain every version of the uncleaned records. Keys may be numeric or strings.
"""
