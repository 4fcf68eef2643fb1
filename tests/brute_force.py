"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cached_property

import numpy as np

from shelfrank.jobs.common_sql import GRAPH, USER_PRODUCT_PAIRS
from tests.compare import create_duckdb_connection


class ReferenceShop:
    """Computes expected results for a data directory, using a dense matrix for the co-review graph."""

    def __init__(self, data_dir: str):
        self._database = create_duckdb_connection(data_dir)
        self.edges = self.rows(GRAPH)
        self.nodes = sorted({src for src, _, _ in self.edges})
        self.index = {node: i for i, node in enumerate(self.nodes)}
        self.pairs = {
            (user, product) for user, product, _ in self.rows(USER_PRODUCT_PAIRS)
        }
        self.catalogue = {
            product for (product,) in self.rows("SELECT product_id FROM products")
        }
        self.neighbours, self.baskets, self.audiences = (
            defaultdict(set) for _ in range(3)
        )
        for src, dst, _ in self.edges:
            self.neighbours[src].add(dst)
        for user, product in self.pairs:
            self.baskets[user].add(product)
            self.audiences[product].add(user)

    def rows(self, query: str) -> list[tuple]:
        return self._database.sql(query).fetchall()

    @cached_property
    def transitions(self) -> np.ndarray:
        weights = np.zeros((len(self.nodes), len(self.nodes)))
        for src, dst, weight in self.edges:
            weights[self.index[src], self.index[dst]] = weight or 0.0
        row_sums = weights.sum(axis=1, keepdims=True)
        return np.divide(
            weights, row_sums, out=np.zeros_like(weights), where=abs(row_sums) > 1e-9
        )

    def converged_ranks(self) -> list[tuple]:
        ranks = np.full(len(self.nodes), 1 / len(self.nodes))
        for iteration in range(1, 101):
            previous, ranks = ranks, 0.15 / len(ranks) + 0.85 * ranks @ self.transitions
            if abs(ranks - previous).sum() < 1e-4:
                break
        return [(node, float(rank), iteration) for node, rank in zip(self.nodes, ranks)]

    def personal_scores(self, user: str) -> dict[str, float]:
        """Return personalized PageRank scores for the user's recommendation candidates."""
        seeds = np.array(
            [node in self.baskets[user] for node in self.nodes], dtype=float
        )
        scores = restart = seeds / max(seeds.sum(), 1)
        for _ in range(10):
            scores = 0.15 * restart + 0.85 * scores @ self.transitions
        candidates = self.catalogue - self.baskets[user]
        return {
            n: float(s)
            for n, s in zip(self.nodes, scores)
            if n in candidates and s > 1e-12
        }

    def distances_from(self, source: str, allowed_nodes: set[str]) -> dict[str, int]:
        distances, frontier, hops = {}, {source}, 0
        while frontier:
            distances.update(dict.fromkeys(frontier, hops))
            frontier = (
                set().union(*(self.neighbours[n] for n in frontier))
                & allowed_nodes - distances.keys()
            )
            hops += 1
        return distances

    def components(self) -> list[tuple]:
        unvisited, rows = set(self.nodes), []
        while unvisited:
            component = self.distances_from(min(unvisited), unvisited).keys()
            rows += [(node, min(component), len(component)) for node in component]
            unvisited -= component
        return rows

    def hops(self, sources: list[str]) -> list[tuple]:
        distances = {
            source: self.distances_from(source, self.catalogue) for source in sources
        }
        return [
            (
                p,
                *min(
                    ((d[p], source) for source, d in distances.items() if p in d),
                    default=(None, None),
                ),
            )
            for p in self.catalogue
        ]

    def core(self, min_degree: int) -> set[tuple]:
        pairs = self.pairs
        while True:
            user_degrees, product_degrees = (
                Counter(pair[side] for pair in pairs) for side in (0, 1)
            )
            remaining_pairs = {
                (u, p)
                for u, p in pairs
                if min(user_degrees[u], product_degrees[p]) >= min_degree
            }
            if remaining_pairs == pairs:
                return remaining_pairs
            pairs = remaining_pairs
