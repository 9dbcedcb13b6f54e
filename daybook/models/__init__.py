"""Models of account behaviour, learned from the postings."""
