"""DataFrame-to-DataFrame operators: rating analytics, basket mining, clustering, link analysis, sketches."""
