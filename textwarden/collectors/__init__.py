"""Collectors that parse fetched article API, forum and blog pages into raw records.

Fetching happens upstream; collectors read tables with one row per request. Each collector converts
its listings into *candidates*: one row per listed item, with the record fields, the item's
position in its listing and a ``reason`` if it is rejected. ``payload`` holds the raw item, and
``awaits_page`` flags rejects that can be recovered by refetching the article page.
"""
