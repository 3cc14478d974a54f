"""Reports, views and exercise reports, as functions returning lazy DataFrames."""
