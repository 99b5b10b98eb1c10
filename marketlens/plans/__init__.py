"""End-to-end jobs.  Each function takes a session and the folder of landed
tables (``<name>.parquet`` each) and returns the job's result DataFrame;
jobs that persist a table write it below the session's shared folder
(``spark.checkpoint.dir``) unless an explicit path is given."""
