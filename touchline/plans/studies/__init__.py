"""The six studies of market value, and the job that runs them together."""
