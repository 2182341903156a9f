"""DataFrame-to-DataFrame operators of the trip warehouse: cleaning, deduplication,
dimension lookups, star-schema modelling and data-quality checks."""
