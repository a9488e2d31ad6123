"""Reports and data quality audits, implemented as DataFrame transformations."""
