"""Readers and writers for topic tables (keyed records with topic, partition,
offset and timestamp) and the other exported tables."""
