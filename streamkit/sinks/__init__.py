"""Sinks: result tables, per-batch folders, topics, relational tables and keyed stores."""
