"""Sum term scores for a batch of queries, computing shared partial sums only once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np

from tallybeam.llm.ragged import Ragged


@dataclass(frozen=True)
class SharingGraph:
    """A DAG of partial sums, with nodes numbered in order: terms, shared term sets, then queries.

    ``operands`` lists the earlier nodes that each non-term node sums. A node's operands cover disjoint terms,
    so there is exactly one path from each of a query's terms to the query node.
    """

    terms: int
    queries: int
    operands: tuple[tuple[int, ...], ...]

    @classmethod
    def mine(cls, queries: Sequence[Collection[int]], num_terms: int) -> SharingGraph:
        """Greedily factor out closed frequent itemsets until no two queries share more than one operand.

        Each step pairs the most frequent operand with the one it co-occurs with most often. The intersection of the
        queries containing both becomes a new node, which replaces its operands in those queries and may itself be
        factored into a larger set.
        """
        itemsets = [set(query) for query in queries]
        queries_by_node = defaultdict(set)
        shared_sets = []
        for query, operands in enumerate(itemsets):
            for operand in operands:
                queries_by_node[operand].add(query)
        heap = [
            (-len(query_ids), operand)
            for operand, query_ids in queries_by_node.items()
            if len(query_ids) > 1
        ]
        heapify(heap)

        while heap:
            _, operand = heappop(heap)
            candidates = set().union(
                *(
                    itemsets[query]
                    for query in _exclude_longest_query(
                        queries_by_node[operand], itemsets
                    )
                )
            ) - {operand}
            support = max(
                (
                    queries_by_node[operand] & queries_by_node[other]
                    for other in candidates
                ),
                key=len,
                default=(),
            )
            if len(support) < 2:
                continue
            common = set.intersection(*(itemsets[query] for query in support))
            node = num_terms + len(shared_sets)
            shared_sets.append(common)
            queries_by_node[node] = support
            for child in common:
                queries_by_node[child] -= support
            for query in support:
                itemsets[query] -= common
                itemsets[query].add(node)
            for updated_node in (operand, node):
                heappush(heap, (-len(queries_by_node[updated_node]), updated_node))
        return cls(
            num_terms,
            len(itemsets),
            tuple(tuple(sorted(operands)) for operands in (*shared_sets, *itemsets)),
        )

    @property
    def additions(self) -> int:
        """The number of additions per evaluation. Without sharing, this is the total number of query terms."""
        return sum(map(len, self.operands))

    def evaluate(
        self, postings: Ragged, impacts: np.ndarray, num_documents: int
    ) -> np.ndarray:
        """Return one row of document scores per query.

        ``postings`` holds each term's documents, and ``impacts`` the corresponding scores. Each non-term node has
        one accumulator over the documents, which is computed once and reused by all dependent nodes.
        """
        accumulators = np.zeros((len(self.operands), num_documents), np.int64)
        term_postings = list(zip(postings, postings.like(impacts)))
        for accumulator, operands in zip(accumulators, self.operands):
            for operand in operands:
                if operand >= self.terms:
                    accumulator += accumulators[operand - self.terms]
                else:
                    doc_indices, scores = term_postings[operand]
                    accumulator[doc_indices] += scores
        return accumulators[len(accumulators) - self.queries :]


def _exclude_longest_query(
    query_ids: Collection[int], itemsets: Sequence[Collection[int]]
) -> list[int]:
    """Return all query ids except the longest query's, to avoid rescanning a very long query.

    This is safe because any operand shared by two queries also appears in the shorter one.
    """
    return sorted(query_ids, key=lambda query: (len(itemsets[query]), query))[:-1]
