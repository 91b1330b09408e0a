"""Pure-Python reference implementations and synthetic test data."""
