"""Table transformations: meter feed curation and reports, purchases, cluster metrics."""
