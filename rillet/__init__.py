"""rillet: game-telemetry and text jobs on Spark DataFrames and Structured Streaming.

``rillet.jobs`` holds one function per batch job, ``rillet.runs`` the batch jobs that write
their outputs, and ``rillet.streaming`` the continuous forms. The building blocks live in
``functions`` (column expressions), ``operators`` (distributed running sums), ``sources``,
``plans`` (the jobs as DataFrame-to-DataFrame functions) and ``sinks``.
"""
