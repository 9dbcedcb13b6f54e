"""Column expressions: exact money arithmetic, account sides, dates and text fields."""
