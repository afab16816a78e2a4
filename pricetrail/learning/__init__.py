"""Statistical models of prices and listings."""
