"""End-to-end pipeline entry points, from fetched pages or raw files to reports."""
