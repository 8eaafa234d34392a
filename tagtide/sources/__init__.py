"""Data sources: the tweet feed, text files and recorded datasets."""
