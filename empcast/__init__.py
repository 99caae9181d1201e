"""empcast: survey-record streams to per-batch employment classifiers and queryable predictions.

The package is a set of DataFrame -> DataFrame operators on Spark:

* ``sources``    read and write the survey topic, CSV batch files, requests, the history and models
* ``functions``  column expressions shared by the operators (typing, JSON fields, labels, names)
* ``operators``  batching, feature encoding, class weighting, training and scoring
* ``streaming``  the same jobs as Structured Streaming queries with checkpointed state
* ``plans``      jobs wired to a folder of input tables, one function per job
"""

__version__ = "0.1.0"
