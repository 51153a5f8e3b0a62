"""Read input tables and write results, state and intermediate tables."""
