"""Input table readers and storage for the tables and files that the jobs maintain."""
