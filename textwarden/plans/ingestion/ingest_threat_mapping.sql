SELECT category, keyword AS pattern, severity FROM configured_entries
