"""cardwatch: card-payment fraud scoring and alert reporting on Apache Spark.

The library trains a random-forest fraud model from labelled transactions,
scores JSON transaction messages in batch or with Structured Streaming,
keeps a keyed alert store (last write per ``(time, amount)`` wins) and
computes the analyst reports built on that store.  Every job is a
DataFrame plan; nothing is pulled through the Spark driver.
"""

__version__ = "0.2.0"
