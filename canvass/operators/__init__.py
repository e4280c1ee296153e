"""DataFrame-to-DataFrame operators over the survey and the game log."""
