"""Data maintenance jobs: publishing, reloading, compaction, backfills and archiving."""
