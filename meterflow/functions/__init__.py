"""Column expressions shared by the jobs: client scope, metering, dates and text."""
