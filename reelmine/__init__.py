"""Batch and streaming analytics for movie ratings on Apache Spark.

The package covers four families of work, each written as DataFrame jobs:

* rating analytics: genre and five-year-period averages, the most-reviewed
  movie per genre and period, per-user counts of above-average scores;
* market-basket mining: per-user baskets, level-wise frequent itemsets and
  pairwise association rules;
* clustering: k-means (squared Euclidean or Manhattan distance) and
  k-medians from given initial centroids;
* link analysis: out-degrees and PageRank over a link multigraph.

``reelmine.operators`` holds the pure DataFrame operators,
``reelmine.sources`` the typed readers, raw-line parsers and text sinks,
``reelmine.plans`` the end-to-end jobs that read tables and write outputs,
and ``reelmine.streaming`` the Structured Streaming versions.
"""

__version__ = "0.1.0"
