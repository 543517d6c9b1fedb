"""fabriclens: data-centre fabric inventory and policy analytics on Apache Spark.

The library turns controller, load-balancer and orchestrator responses into
stored snapshot objects, and derives port, VLAN, optic, node and security
contract reports from those snapshots. Every report covers all environments
and all snapshots at once; the snapshot key ``(env, batch)`` is part of every
join and grouping so that fabrics never mix.

Layers:

* ``sources``   - readers for the inventory, catalog, responses and stored objects
* ``functions`` - column expressions (distinguished-name parsing, CIDR, counters)
* ``operators`` - reusable DataFrame operators (range expansion, ordered lists,
  fixed-point graph search, snapshot-to-snapshot comparison)
* ``plans``     - the reports and jobs built from them
* ``streaming`` - Structured Streaming versions of ingestion and alerting
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
