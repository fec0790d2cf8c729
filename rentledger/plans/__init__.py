"""End-to-end jobs. Each reads input tables, maintains tables or files in an output directory, and is safe to restart."""
