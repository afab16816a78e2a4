"""DataFrame transformations that build the catalogue's tables and reports."""
