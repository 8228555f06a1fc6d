"""postpulse: sentiment and trend analytics over short public posts, on Spark.

The library turns a queue of raw JSON post records into analysed posts (language
gate, typed fields, event time, lexicon sentiment of the longest sentence) and
from those into sliding-window leaderboards of hashtags, mentioned users and
active authors, overall sentiment counts, and the messages a dashboard shows.
The same DataFrame operators serve stored tables and Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
