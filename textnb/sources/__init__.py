"""Readers and writers: input tables, corpus trees, SequenceFiles, model stores."""
