"""Web archives (WARC 1.1, ISO 28500): `records` implements the format, `archives` reads and writes
files, and `captures` groups records by fetch."""
