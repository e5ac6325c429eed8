"""DataFrame-to-DataFrame operators: keyed tables, versioned cells, analytics, ordering, sketches."""
