"""farelens: Spark analytics for airline itineraries and social-media engagement.

Readers and writers for the delimited files the data travels in, itinerary reshaping
(per-segment lists to arrays or a flat table), fare, airline, route and calendar analyses,
post-profile merges and engagement reports, and column profiling, all as lazy DataFrame
functions built from Spark's own expressions.
"""

__version__ = "0.1.0"
