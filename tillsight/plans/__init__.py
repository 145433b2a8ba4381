"""Jobs: each reads the raw tables in a folder and returns one report DataFrame."""
