"""tessella: analytics jobs on Spark DataFrames.

``tessella.plans`` and ``tessella.streaming`` hold the jobs (functions of a
session and a folder of input tables); ``tessella.functions``,
``tessella.operators`` and ``tessella.sources`` hold the pieces they are built
from.  ``python -m tessella list`` shows every job.
"""

__version__ = "0.1.0"
