"""rentlens: rent analytics over classified-ad listings, built on Spark.

The library turns saved search-result pages into clean listing tables,
appends only listings whose link has not been stored before (in batch or
with Structured Streaming), infers apartment size from titles and answers
rent questions per neighborhood: daily counts and medians, all-time medians
and means, price histograms and the newest matching posts.

Every job is a lazy DataFrame plan; nothing is collected to the driver
except a handful of bounded counts used to decide whether to write.
"""

__all__ = ["schema", "session"]
