"""Jobs and flows: table-reading jobs per analysis, file-to-file flows and report flows."""
