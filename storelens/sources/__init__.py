"""Readers for landed tables, and decoders from each feed's wire format to typed rows."""
