"""DataFrame operators: the fact, reports, dimensions, checks and analyses."""
