"""Readers and writers: typed tables, CSV, JSON reports, ``.npy`` shards, file inventories."""
