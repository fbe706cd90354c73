"""Read-only reports. Each takes DataFrames and parameters, and returns a DataFrame."""
