"""Generic DataFrame operators: relational, ranking and graphs."""
