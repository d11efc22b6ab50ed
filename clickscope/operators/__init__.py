"""Table-level operations over clicks, sessions and scored rows."""
