"""reviewlens: product-review analytics on Spark.

The library loads raw review tables and JSON-line review feeds, removes
duplicate reviews, scores helpfulness votes, measures review length and
compares product categories on three proxies: sales (number of reviews),
market size (number of distinct reviewers) and customer satisfaction (share
of 4 and 5 star ratings among reviews with more than 10 votes).

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column``
builder on top of Spark's own functions, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
