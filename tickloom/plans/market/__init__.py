"""Market analytics. Transforms expect valid, timestamped trades and valid quotes."""
