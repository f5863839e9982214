"""hawkerlens: place-review analytics and food-news feed monitoring on Apache Spark.

The package turns crawled place JSON into deduplicated place, reviewer and
review tables, flags places that are about a dish, cleans review text, scores
topics and picks keywords, and flattens, filters and merges search-interest,
news and video feeds into reports. Every job is a DataFrame plan; Python only
runs inside Arrow-batched tasks where a model or a greedy pick needs it.
"""

__version__ = "0.1.0"
