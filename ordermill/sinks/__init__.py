"""Output sinks. Every sink accepts numbered batches, and batch writes are idempotent."""
