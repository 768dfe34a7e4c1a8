"""Named jobs over the catalog tables: functions of (spark, tables_dir) returning DataFrames."""
