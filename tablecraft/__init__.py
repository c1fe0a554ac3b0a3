"""tablecraft: PySpark operators and batch jobs that turn landed delimited report files into
typed tables and reports.

Two pipelines are built from the operators: domestic flight movements with an airfield
register, and car-rental listings with a state register. See ``tablecraft.jobs`` for the
runnable jobs and README.md for how to run them.
"""

__version__ = "0.1.0"
