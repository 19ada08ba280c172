"""Readers and writers: trip tables, export-folder listings, CSV folders and the experiment store."""
