"""Jobs that load the landed feeds: decode, validate, archive, and update the warehouse."""
