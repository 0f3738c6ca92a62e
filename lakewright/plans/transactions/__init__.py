"""Transactions: validation, the latest-state table, daily totals and the account dimension."""
