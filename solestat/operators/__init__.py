"""DataFrame operators: summaries, partial summaries, profiles, feeds and designs."""
