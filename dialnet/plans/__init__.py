"""End-to-end jobs.  Each ``*_job``-style function takes (spark, data_dir),
reads the raw tables of that folder and returns a lazy DataFrame."""
