"""Readers, writers and persisted tables. A location is any URI that Spark can open."""
