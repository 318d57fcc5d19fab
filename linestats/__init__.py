"""linestats: text, access-log and ordered-sequence analytics as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  - column expressions (tokenizers, log-line parsing, rounding,
  ordering keys, sequence predicates).  Pure expressions, no actions.
* ``operators``  - DataFrame -> DataFrame building blocks (word counts,
  co-occurrence matrices, per-host means, sketches, batch upserts).
* ``sources``    - reading text folders and tables, writing text outputs.
* ``plans``      - end-to-end jobs and named queries over a folder of tables.
* ``streaming``  - Structured Streaming versions of the jobs, restartable from
  their checkpoints.

Everything is expressed with Spark's built-in expressions so Catalyst can prune,
push down and code-generate; Python runs inside tasks only for the bounded-memory
frequency sketch.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
