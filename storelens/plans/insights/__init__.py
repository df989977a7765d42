"""Jobs that drill down from the daily totals into orders, channels, campaigns, queries and pages."""
