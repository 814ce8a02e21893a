"""Structured Streaming versions of the jobs.

Each job starts one or more queries on streaming DataFrames and keeps its
results in tables under an output folder; ``read_*`` functions return the
current state as a batch DataFrame. Stateful operators keep their state in
the checkpoint folder (RocksDB), so a stopped job resumes where it left off.
No watermark is used: a copy must match however late it arrives.
"""
