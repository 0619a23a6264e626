"""DataFrame-to-DataFrame operators. Each takes column names so it works on
text files and on any table alike, stays lazy and never collects data."""
