"""tagloom: customer tagging, profiles and audiences as Spark jobs.

The library turns member, order, order-line and web-log tables into per-member
tags (rule, statistics and machine-learned), merges them into profiles, and
selects, counts and exports audiences from those profiles. Around that sit
clickstream sessionization, type-2 warehouse history and everyday ETL steps.

Modules:
    sources    readers, writers and the staged-publish table store
    functions  column expressions (times, text masks, identifiers, dates)
    operators  DataFrame -> DataFrame building blocks
    plans      whole jobs that read a folder of tables and return results
    streaming  Structured Streaming versions of the log and history jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
