"""Inspect the nodes and metrics of an executed physical plan."""

from pyspark.sql import DataFrame


def steps(df: DataFrame, name_prefix: str) -> list:
    """Execute the DataFrame and return the physical plan nodes whose name starts with `name_prefix`."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    nodes = []
    while stack:
        nodes.append(stack.pop())
        stack += map(nodes[-1].children().apply, range(nodes[-1].children().size()))
    return [node for node in nodes if node.nodeName().startswith(name_prefix)]


def sum_metric(nodes: list, metric: str) -> int:
    return sum(node.metrics().apply(metric).value() for node in nodes)
