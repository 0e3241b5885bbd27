"""lumen: keyed light-command processing on Spark.

Lights receive ``TURN_ON`` / ``TURN_OFF`` commands, either as typed rows or as
JSON messages on a topic.  This package tracks a state machine per light,
separates real state changes from redundant commands, keeps running counts and
current-state snapshots, decodes / validates / encodes the JSON payloads,
diagnoses the topic itself, and runs all of it as batch DataFrame jobs or as
Structured Streaming jobs with checkpointed per-light state.

Layout:

* ``lumen.schemas``     declared schemas of the five input tables
* ``lumen.functions``   column expressions: state machine, JSON payload codec
* ``lumen.operators``   DataFrame -> DataFrame operators (keyed scans, topic checks, ...)
* ``lumen.sources``     table readers, literal / counter / Kafka sources and sinks
* ``lumen.streaming``   stateful stream processors and continuous jobs
* ``lumen.plans``       the end-to-end jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
