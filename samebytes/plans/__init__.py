"""Whole jobs. Each reads its input tables from a data folder (see
``samebytes.sources.tables``) and returns a DataFrame; jobs that publish or
write tables do so into the shared folder named by ``spark.checkpoint.dir``
unless given an explicit output folder."""
