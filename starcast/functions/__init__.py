"""Row-level building blocks: column expressions and array helpers for executor-side code."""
