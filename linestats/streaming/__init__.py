"""Structured Streaming versions of the jobs.

Every job follows one pattern:

* rows whose id (``line_id``, ``event_id``) was delivered before are left out.  The
  ids seen are a table in the query checkpoint, so an id counts once also across a
  stop and restart.  No watermark is used, because no row may be dropped for
  arriving late.
* each micro-batch writes a *mergeable partial* (sums and counts, new rows,
  quarantined lines) to ``<store>/<table>/batch_id=<k>``, overwriting that
  folder.  A batch replayed after a failure therefore replaces its own output
  instead of adding to it, and the checkpoint commits source offsets and state
  together with the batch.
* the current result is read by merging the partials with a partially
  aggregated ``groupBy``; it does not depend on batch boundaries or arrival
  order.
"""
