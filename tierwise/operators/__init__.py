"""DataFrame operators: the building blocks of scoring and reporting."""
