"""Typed readers and writers at the edges of every job."""
