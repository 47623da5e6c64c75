"""Preparing text for language-model training: filtering, deduplication, decontamination,
tokenising and writing documents, as Spark jobs."""
