"""DataFrame-to-DataFrame building blocks: dedupe, summaries, joins, rankings, custom functions."""
