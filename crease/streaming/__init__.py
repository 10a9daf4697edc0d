"""Continuous variants: landed files ingested as they arrive, batting totals kept current.

Both use Structured Streaming with a checkpoint folder, so a restart resumes where the last
committed micro-batch ended; writes inside each micro-batch replace exactly what that batch
owns, so a replayed batch leaves the same data.
"""
