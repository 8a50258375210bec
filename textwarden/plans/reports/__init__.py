"""Threat reports by day, keyword, author and tag."""
