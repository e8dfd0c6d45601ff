"""Incremental updates to stored tables for late-arriving and backdated rows."""
