"""Market reports that compare revenue and shop counts with population, independent of the panel."""
