"""Generic DataFrame transformations with no railway-specific logic."""
