"""The jobs' DataFrame plans, grouped by subject area."""
