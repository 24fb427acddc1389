"""Generic DataFrame and table operators, with no order or customer business logic."""
