"""Who manages whom among the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.plans.current import Current
from vaultline.session import stored

CHAINS = """
with recursive chains(store_id, chain) max recursion level {levels} as (
    select store_id, array(store_id) from {steps}
    union all
    select c.store_id, array_append(c.chain, s.next_id) from chains c join {steps} s on s.store_id = element_at(c.chain, -1)
    where s.next_id is not null and not array_contains(c.chain, s.next_id)),
longest as (select store_id, max_by(chain, size(chain)) as chain from chains group by store_id),
closed as (
    select l.store_id, chain, coalesce(array_position(chain, s.next_id), 0) as back
    from longest l join {steps} s on s.store_id = element_at(chain, -1))
select store_id, chain, cast(if(back > 0, back, size(chain)) - 1 as int) as depth,
       if(back > 0, array_min(slice(chain, cast(back as int), size(chain))), element_at(chain, -1)) as top_store_id
from closed
"""


def management_chains(stores: DataFrame, staff: DataFrame) -> DataFrame:
    """Follow each store (``store_id``, ``manager_staff_id``) to the store where its manager (``staff_id``, ``store_id``) works.

    A chain ends at the last store, or before the first one that it would meet again.  ``depth`` counts the steps to
    that circle, or to the last store; ``top_store_id`` is the circle's smallest store, or the last one.
    """
    work = staff.selectExpr("staff_id as manager_staff_id", "store_id as next_id")
    known = stores.selectExpr("store_id as next_id", "true as exists")
    steps = stored(stores.join(work, "manager_staff_id", "left").join(known, "next_id", "left")
                   .selectExpr("store_id", "if(exists, next_id, null) as next_id"), "management")
    return stores.sparkSession.sql(CHAINS.replace("{levels}", str(steps.count() + 1)), steps=steps)


def store_management_chain(spark: SparkSession, root: str) -> DataFrame:
    """The chain of management above every store."""
    current = Current(spark, root)
    return management_chains(current.latest("raw_store", "store_id", "store_id", "manager_staff_id"),
                             current.staff("staff_id", "store_id"))
