"""Sports-video viewing: merge two transaction feeds into a star schema and build reports."""
