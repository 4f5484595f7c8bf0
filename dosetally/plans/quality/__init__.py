"""Data quality checks for malformed records, invalid values, gaps and typos that skew reports."""
