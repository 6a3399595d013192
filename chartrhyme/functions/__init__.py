"""Column expressions and vectorised functions that score one block of bars within a task."""
