"""Readers and writers: input tables, file formats and published outputs."""
