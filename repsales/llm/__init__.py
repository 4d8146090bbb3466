"""Preparing training data for language models: formatting, deduplication, scoring, scanning, mixing."""
