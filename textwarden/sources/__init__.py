"""Readers and writers: input tables, raw JSON folders, lexicon files and stored tables."""
