"""DataFrame operators of the warehouse: cleaning, enrichment, the star
schema, reports and the special analyses."""
