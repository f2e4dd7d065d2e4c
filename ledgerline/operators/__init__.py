"""DataFrame -> DataFrame operators, usable in batch jobs and in micro-batches."""
