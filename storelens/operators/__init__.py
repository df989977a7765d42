"""Analytics implemented as storage-agnostic DataFrame transformations."""
