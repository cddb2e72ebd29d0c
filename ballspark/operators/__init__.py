"""Composable operators that take DataFrames and return a DataFrame."""
