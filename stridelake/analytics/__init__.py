"""Reports and metrics over the typed tables, implemented as DataFrame transformations."""
