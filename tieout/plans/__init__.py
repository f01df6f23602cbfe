"""Reports and analyses, implemented as functions from input tables to DataFrames."""
