"""Whole jobs (revenue, prices, order text), SQL reports and table-folder entry points."""
