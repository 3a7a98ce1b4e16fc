"""streamtally: word counts and page-popularity leaderboards on Spark.

Transforms take and return DataFrames and work on static tables and on
Structured Streaming DataFrames alike.  Sources turn Kafka topics, socket
line streams and recorded topic folders into DataFrames; the streaming
package runs the stateful, checkpointed jobs; ``plans`` holds the named
jobs that read a folder of tables and return a result DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
