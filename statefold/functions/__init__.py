"""Column expressions and array routines that run on executors."""
