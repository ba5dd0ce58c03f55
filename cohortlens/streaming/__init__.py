"""Incremental builds on Structured Streaming.

* ``delivery_hits``: append-only code matching with whole-stream de-duplication.
* ``newborn_timing``: per-infant first-claim timing kept current as claims arrive.
* ``coverage``: coverage segments kept current as enrollment months arrive.

Spark keeps what the last two need of each person as state, so a batch costs by
its own rows.  Every step is idempotent per batch id, so a batch replayed after
a failure or restart neither loses nor double-counts rows.
"""
