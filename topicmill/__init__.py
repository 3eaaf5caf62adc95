"""topicmill: topic clustering of document collections on Apache Spark.

The library turns a table of posts into TF-IDF features, optionally reduces
them with latent semantic analysis, groups them with k-means (full Lloyd or
mini-batch), describes and measures the clusters, saves the fitted model and
scores new text or feature rows in batch or with Structured Streaming.

Every step is a DataFrame transformation; only model-sized state (vocabulary,
centres, latent basis) is brought to the Spark driver.
"""

__version__ = "0.1.0"
