"""DataFrame operators: validation, deduplication, matching, marts and checks.

Each operator takes DataFrames and column names and returns a lazy
DataFrame; only the gates and contract checks run an action, and only to
decide whether to raise.
"""
