"""Readers and writers at the edges of the pipeline: topic, Bronze objects, Silver and Gold tables."""
