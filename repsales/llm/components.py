"""Connected components of a large graph of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from repsales.llm.tables import stored
from repsales.operators import components as graph


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) for every node in links ``a``, ``b``."""
    return graph.components(links, stored)


def star_links(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Of nodes 0 to ``count - 1`` linked by pairs (a, b): each node's smallest connected node."""
    label = np.arange(count)
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if (low == label).all():
            return label
        label = low
