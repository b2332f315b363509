"""trendflow: trending-topic and segment-lookup analytics on Spark.

The library reads a feed of nested JSON RSVP messages (from a message topic or
from stored tables), decodes and validates them, unnests each group's topics
into mentions, counts them over tumbling and sliding event-time or
arrival-time windows, ranks the leaders of each window, and tags requests with
segment ids taken from nested JSON rule documents.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so one definition serves batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
