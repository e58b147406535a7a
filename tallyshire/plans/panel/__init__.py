"""The county-year panel that combines all sources, and the tables derived from it."""
