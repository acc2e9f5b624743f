"""Data quality rules, stored validation results, and audits for diagnosing failures."""
