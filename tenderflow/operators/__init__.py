"""DataFrame transformations for features, reports, routing and evaluation."""
