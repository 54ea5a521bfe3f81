"""tidewire: a Spark-native headline feed engine.

Headline API answers are flattened into article messages, published to a topic, streamed
into a CSV stage, loaded once per file into typed article tables while rejected rows are
counted, and joined with JSON-lines snapshots into CSV reports.  Every step is a DataFrame
transformation so that the same code runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
