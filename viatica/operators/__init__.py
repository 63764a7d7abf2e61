"""Domain-agnostic DataFrame operators designed to scale to very large groups."""
