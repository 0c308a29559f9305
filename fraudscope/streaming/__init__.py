"""Structured Streaming versions of the batch jobs: the same column expressions, kept current
over append-only sources with checkpointed, restartable queries."""
