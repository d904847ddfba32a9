"""Column expressions shared by the loader and the reports."""
