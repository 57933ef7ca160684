"""Column expressions shared by the loaders, splits and scorers."""
