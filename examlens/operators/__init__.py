"""DataFrame-to-DataFrame operators: cleaning, catalogs, summaries, progress, reports."""
