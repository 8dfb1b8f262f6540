"""Jobs over a warehouse root: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the stored tables as ``<name>.parquet``.
Keyword parameters default to the plant's standard scenario and can be
changed by the caller.
"""
