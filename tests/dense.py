"""Dense reference matrices of shop data, for validating results with no unique correct answer."""

from __future__ import annotations

from functools import cache

import numpy as np

from basketrec.queries import baskets_sql
from tests.support import open_tables


class DenseShop:
    """Item-item co-occurrence (``counts``) and similarity (``cosine``) matrices.

    ``ids`` lists the items in matrix order, and ``at`` maps an item id to its index.
    """

    def __init__(self, baskets):
        self.ids = sorted(set().union(*baskets))
        self.at = {item: i for i, item in enumerate(self.ids)}
        self.counts = np.zeros((len(self.ids), len(self.ids)))
        for basket in baskets:
            indices = [self.at[item] for item in basket]
            self.counts[np.ix_(indices, indices)] += 1
        self.freq = self.counts.diagonal().copy()
        np.fill_diagonal(self.counts, 0)
        self.cosine = self.counts / np.sqrt(np.outer(self.freq, self.freq))

    def pairs(self, mask):
        """Return the id pairs selected by a symmetric mask, with the smaller id first."""
        return {
            (self.ids[i], self.ids[j]) for i, j in zip(*np.nonzero(np.triu(mask, 1)))
        }


def query(folder, sql):
    """Run a DuckDB query against the shop tables in ``folder`` and return all rows."""
    with open_tables(folder) as connection:
        return connection.sql(sql).fetchall()


@cache
def load_dense_shop(folder):
    """Build a ``DenseShop`` from the training baskets in ``folder``."""
    sql = f"SELECT list(item_id) FROM ({baskets_sql.BASKET_ITEMS}) GROUP BY order_id"
    return DenseShop([basket for (basket,) in query(folder, sql)])
