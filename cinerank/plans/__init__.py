"""End-to-end jobs.  Each public job takes ``(spark, data_dir)``: it reads the
raw tables from ``data_dir``, runs the operators and returns a DataFrame.
Jobs that must leave tables behind write them under the session's shared
folder (see :func:`cinerank.session.shared_dir`)."""
