"""The licence registry built from yearly shop lists, and the counts and reports derived from it."""
