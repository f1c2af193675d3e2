"""Writers for delimited files."""
