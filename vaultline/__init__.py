"""vaultline: a Spark-native Data Vault warehouse for a film-rental chain.

Daily delimited feeds land in a date-partitioned raw layer, load incrementally
into hash-keyed hubs, links and history-keeping satellites, are audited, and
feed reporting marts that are exported as CSV.  Everything runs as Spark
DataFrame jobs driven by table declarations (see ``vaultline.plans.model``).
"""

__all__ = ["session"]
