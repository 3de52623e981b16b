"""Column-expression helpers shared by operators and jobs."""
