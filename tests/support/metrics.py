"""Helpers for reading scan and shuffle metrics from an executed physical plan."""


def collect_plan_nodes(frame):
    """Execute a DataFrame and return the nodes of its final physical plan."""
    frame.collect()
    return _flatten_plan(frame._jdf.queryExecution().executedPlan())


def sum_metric(nodes, metric_name, node_prefix=""):
    """Sum a metric over the plan nodes that report it and whose name starts with `node_prefix`."""
    metrics = (
        node.metrics().get(metric_name)
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    )
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


def count_files_read(frame):
    """Execute a DataFrame and return the number of files scanned."""
    return sum_metric(collect_plan_nodes(frame), "numFiles")


def rows_shuffled(frame):
    """Execute a DataFrame and return the number of shuffle records written."""
    return sum_metric(collect_plan_nodes(frame), "shuffleRecordsWritten", "Exchange")


def _flatten_plan(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        return _flatten_plan(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _flatten_plan(node.plan())
    children = node.children()
    return [
        node,
        *(
            descendant
            for n in range(children.size())
            for descendant in _flatten_plan(children.apply(n))
        ),
    ]
