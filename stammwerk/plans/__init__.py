"""Jobs: one function per report or extraction step.

Each public job takes ``(spark, source_dir)``, reads the tables it needs from the
source directory and returns a DataFrame. The DataFrame-level functions they are
built from take and return DataFrames, so they compose and can be tested on
small frames.
"""
