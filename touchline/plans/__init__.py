"""Jobs that combine the operators and store their results."""
