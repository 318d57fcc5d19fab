"""Readers and writers: tables, folders of text files, sorted text outputs."""
