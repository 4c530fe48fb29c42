"""DataFrame transformations: cleaning, joins, reports, data quality checks and feature engineering."""
