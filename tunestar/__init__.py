"""tunestar: a Spark-native sales warehouse for a digital music store.

The package loads landed CSV text into typed staging rows, checks the store's
declared constraints, builds a star schema (six dimensions and an invoice-line
fact), and answers sales, customer and catalogue reports. Every job is a
DataFrame plan that Spark partitions, shuffles and optimises; nothing passes
whole through the Spark driver.

Sub-packages:

- ``sources``   reading the store tables and parsing landed CSV lines
- ``functions`` column expressions (price bands, clock and calendar fields)
- ``operators`` reusable DataFrame operators (gap-free keys, top-k, checks)
- ``plans``     the star build, reports, analytics and the refresh jobs
- ``streaming`` Structured Streaming versions of the fact and report jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
