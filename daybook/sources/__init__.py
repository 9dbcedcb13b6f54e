"""Ledger readers with fixed schemas, and the output tables written by the jobs."""
