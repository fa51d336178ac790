"""Data quality and completeness reports for the input."""
