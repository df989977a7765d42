"""Jobs that monitor data collection: health, quota usage, data quality and privacy."""
