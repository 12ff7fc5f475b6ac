"""Readers and writers: catalogue tables, raw text folders, reports."""
