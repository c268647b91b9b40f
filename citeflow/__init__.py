"""Spark jobs that load, search and analyse a corpus of biomedical citations and clinical trials."""

__version__ = "0.1.0"
