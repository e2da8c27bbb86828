"""tessera: batch machine-learning jobs on Spark DataFrames.

The package covers film ratings (cleaning, current-rating tables, matrix
factorization, recommendations, similar items, clustering), labeled web pages
(parsing, feature preparation, gradient-descent linear models, naive Bayes,
trees, curve metrics), hourly bike records (loading, category indexes) and
face photos (pixel vectors, PCA, SVD and eigenfaces).

Layout:
  sources    readers with declared schemas, validation and quarantine sinks
  functions  Column-level helpers (vector math, parsing)
  operators  reusable DataFrame-in / DataFrame-out operators
  plans      end-to-end jobs taking (spark, data_dir)
  streaming  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
