"""studyload: stage and publish cancer-genomics study uploads with Spark.

Staging turns uploaded metadata files and the raw lines of data files into
long, typed staging tables under a change set. Publishing turns finished
change sets into normalised study, patient, sample, profile and mutation
tables with stable integer keys. Everything is expressed with DataFrames,
Spark SQL and Structured Streaming so that it scales with the cluster.
"""

from studyload.session import build_session, scratch_dir
from studyload.sources.tables import StudyInputs

__all__ = ["build_session", "scratch_dir", "StudyInputs"]
