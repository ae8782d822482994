"""streamkit: stream and table analytics operators on Spark SQL and Structured Streaming.

Operators take DataFrames and column names and return DataFrames; they work on
static and streaming input alike unless their docstring says otherwise.
Sources turn files, landed tables and message topics into (streaming)
DataFrames, sinks deliver results to files, topics, relational tables and keyed
stores, and ``streamkit.plans`` binds the operators to concrete tables as
runnable jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
