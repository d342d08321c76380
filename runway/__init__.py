"""Flight-delay analytics on Spark.

The package turns landed vendor feeds (flight schedules, hourly airport weather,
tracked movements, a predictions topic and a chat bot's message log) into keyed
tables, derives weather and congestion features, attaches the nearest weather
reading to both ends of every flight, fits delay encodings, trains and applies a
two-stage delay classifier and answers travellers' route questions in bulk.

Everything is expressed with the DataFrame, SQL, MLlib and Structured Streaming
APIs so that Catalyst plans the work and it scales with the cluster.

Layout:
    functions  column expressions (time parsing, bands, keys, sanitising)
    sources    readers and normalisers for the landed tables, message sinks
    operators  reusable relational operators (as-of join, upserts, range counts,
               fitted encoders, greedy unique acceptance, cascades)
    plans      the jobs, one function per query, taking a session and a folder
    streaming  the same jobs as Structured Streaming queries
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
