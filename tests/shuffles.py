"""How much a query shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled_bytes(df: DataFrame) -> int:
    """Uncompressed bytes that the shuffles of ``df`` wrote; ``df`` must have been run."""
    total, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        if kind == "ShuffleExchangeExec":
            total += plan.metrics().apply("dataSize").value()
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return total
