"""Streaming jobs that ingest incoming files, tracking progress with Spark checkpoints instead of high-water marks.

Every job returns stream writers that are ready to start: use ``run_available_now`` to process the available
data and stop, or any other trigger to keep running. No job drops late-arriving rows.
"""
