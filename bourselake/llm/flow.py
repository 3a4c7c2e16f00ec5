"""Plan a data mix: compute each source's target and allocate document words to it with a min-cost flow.

Documents that belong to the same set of sources form a pattern. The network has arcs from a supply node to every
pattern, from each pattern to its sources, and from each source to a sink with the source's quota as capacity.
The increasing cost of reusing a pattern is modelled by parallel supply arcs of increasing cost.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]


def allocate_capped_targets(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate `total` by weight to the sources in `caps`, redistributing any excess over a cap to the rest."""
    targets = dict.fromkeys(caps, 0.0)
    weighted_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = float(
            min(caps[source], total * weights[source] / remaining_weight)
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def min_cost_flow(
    sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
    arcs_per_repeat: int = 16,
) -> dict[Pattern, Counter]:
    """Return the word count each pattern supplies to each source, filling quotas as far as possible at minimum cost.

    A pattern's k-th supply arc carries 1 / `arcs_per_repeat` of its size at a cost of k per word, so the cost is
    quadratic in the number of repeats. All other arcs have zero cost, so the successive shortest paths are simply
    all paths that begin with a first arc, then all that begin with a second, and so on.
    """
    network = _FlowNetwork(sizes, quotas)
    for arc in range(max_repeats * arcs_per_repeat):
        for pattern, size in sizes.items():
            network.supply(
                pattern,
                size * (arc + 1) // arcs_per_repeat - size * arc // arcs_per_repeat,
            )
    return {pattern: +source_flows for pattern, source_flows in network.given.items()}


class _FlowNetwork:
    def __init__(self, sizes: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.given = {pattern: Counter() for pattern in sizes}
        self._lacking = Counter(quotas)
        self._patterns_of = defaultdict(list)
        for pattern in sizes:
            for source in pattern:
                self._patterns_of[source].append(pattern)
        # Sources with no residual path to an unmet quota. Adding flow never creates one.
        self._closed = set()

    def supply(self, pattern: Pattern, n_words: int) -> None:
        """Push up to `n_words` from a pattern to unmet quotas, rerouting other patterns' flow to free capacity."""
        while n_words and (path := self._augmenting_path(pattern)):
            end_source = path[0][2]
            bottleneck = min(
                n_words,
                self._lacking[end_source],
                *(
                    self.given[supplier][from_source]
                    for supplier, from_source, _ in path[:-1]
                ),
            )
            for supplier, _, to_source in path:
                self.given[supplier][to_source] += bottleneck
            for supplier, from_source, _ in path[:-1]:
                self.given[supplier][from_source] -= bottleneck
            self._lacking[end_source] -= bottleneck
            n_words -= bottleneck

    def _augmenting_path(self, start: Pattern) -> list[tuple[Pattern, Source, Source]]:
        """Return edges (pattern, from source, to source) from an unmet quota back to `start`, which only adds flow."""
        parent_edges = {
            source: (start, source, source)
            for source in start
            if source not in self._closed
        }
        queue = deque(parent_edges)
        while queue:
            source = queue.popleft()
            if self._lacking[source] > 0:
                path = [parent_edges[source]]
                while path[-1][0] != start:
                    path.append(parent_edges[path[-1][1]])
                return path
            for supplier in self._patterns_of[source]:
                if self.given[supplier][source] > 0:
                    unvisited = [
                        neighbour
                        for neighbour in supplier
                        if neighbour not in parent_edges
                        and neighbour not in self._closed
                    ]
                    parent_edges |= {
                        neighbour: (supplier, source, neighbour)
                        for neighbour in unvisited
                    }
                    queue.extend(unvisited)
        self._closed.update(parent_edges)
        return []
