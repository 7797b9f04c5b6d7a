"""Domain-agnostic DataFrame operators, designed to tolerate heavily skewed keys."""
