"""Readers of landed responses: market pages, CSV lines and news-feed fetches."""
