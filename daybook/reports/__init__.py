"""Accounting reports over the marts and the postings."""
