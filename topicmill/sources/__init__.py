"""Readers and writers: raw tables, folder corpora and the model store."""
