"""Column-level builders.  Each function takes and returns ``Column`` objects."""
