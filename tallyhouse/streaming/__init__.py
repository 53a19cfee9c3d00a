"""Structured Streaming jobs over file sources.

A ledger must not drop late data, and rows can arrive years late, so no watermark could ever evict
state. Spark's state store would send all rows of a hot account to one task, so it is only used to
deduplicate ids. Per-account state is kept in warehouse tables. Each micro-batch is combined with
that state using ordinary joins and aggregations, and its output, updated state and batch id are
published in one atomic commit, which gives exactly-once processing.

Each job is a *batch handler*, a function of ``(commit, batch)`` that ``runner.start_stream`` can
apply to any stream. Functions taking ``(spark, data_dir)`` replay an input table through their
handler. Only the load handler deduplicates its own input; run the others on a feed with
``start_stream(..., unique=key)``.
"""
