"""Table-level jobs. Each module offers DataFrame-to-DataFrame functions and,
at its end, entry points that take ``(spark, data_dir)`` and read the landed
tables from that folder."""
