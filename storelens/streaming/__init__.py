"""Structured Streaming jobs that keep tables up to date as files land.

Feeds arrive days late and restate earlier days, so a watermark could never safely drop a row or evict a key.
The jobs therefore avoid Spark's state store, which would grow without bound. All state is stored in tables
partitioned by date, each micro-batch rewrites only the affected data, and the result is the same regardless of
batch order, batch boundaries or replays.

Each job processes all available files and then returns its table. Rerunning it with the same
`output_dir` resumes from its checkpoint.
"""
