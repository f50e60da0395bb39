"""Readers and writers: topic captures, codecs, files, tables and indexes."""
