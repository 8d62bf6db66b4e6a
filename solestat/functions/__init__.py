"""Reusable column expressions: design predicates, purchase rows, exact sums."""
