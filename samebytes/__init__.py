"""samebytes: exact duplicate detection for labelled file datasets on Spark.

A labelled dataset stores one folder per class (``<root>/<label>/<file>``).
The library lists the training files, finds byte-identical copies, and
produces a removal plan: a duplicate group whose members share one label
keeps its smallest path and marks the rest, a group spanning several labels
marks every copy. Files are never deleted; the plan and its totals are
tables and channel messages.

Sub-packages:

* ``functions`` -- column expressions (path parsing, byte codecs, JSON).
* ``sources``   -- readers and writers for the file store and the channels.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- whole jobs that read tables from a folder.
* ``streaming`` -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
