"""Compute mixing quotas and a min-cost flow that fills them, from word totals per source and membership pattern."""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]

# Number of times the per-word cost increases during one pass over a pattern.
STEPS_PER_PASS = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight. Cap each source at ``max_repeats`` times its size and redistribute the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining * positive_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source], remaining, remaining_weight = (
            float(target),
            remaining - target,
            remaining_weight - positive_weights[source],
        )
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, Counter]:
    """Return the number of words each pattern supplies to each of its sources, as a min-cost max-flow.

    Words flow from patterns to their member sources, up to each source's quota. A pattern supplies them through
    parallel arcs of increasing cost, one per repetition step, so the cost of repetition is convex. All other arcs are
    free, so a path costs the same as its first arc, and successive shortest paths reduces to taking the steps in order.
    """
    network = _FlowNetwork(quotas)
    for step in range(1, max_repeats * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            supply = size * step // STEPS_PER_PASS - size * (step - 1) // STEPS_PER_PASS
            while supply and (sent := network.augment(pattern, supply)):
                supply -= sent
    return {
        pattern: +Counter(
            {source: network.suppliers[source][pattern] for source in pattern}
        )
        for pattern in sizes
    }


class _FlowNetwork:
    def __init__(self, quotas: Mapping[Source, int]):
        self.wanted = Counter(quotas)
        self.suppliers: dict[Source, Counter] = defaultdict(Counter)
        # Sources with no augmenting path to an unfilled quota. They can never gain one, so later searches skip them.
        self.closed: set[Source] = set()

    def augment(self, start: Pattern, supply: int) -> int:
        """Push up to ``supply`` along one augmenting path and return the amount pushed.

        The path can pass through a saturated source if one of its suppliers can be rerouted to another source.
        """
        predecessors = {
            source: (start, ()) for source in start if source not in self.closed
        }
        queue = deque(predecessors)
        while queue:
            source = queue.popleft()
            if self.wanted[source]:
                return self._send(source, predecessors, supply)
            for pattern in +self.suppliers[source]:
                unvisited = [
                    other
                    for other in pattern
                    if other not in predecessors and other not in self.closed
                ]
                predecessors.update(dict.fromkeys(unvisited, (pattern, (source,))))
                queue.extend(unvisited)
        self.closed.update(predecessors)
        return 0

    def _send(
        self,
        end: Source,
        predecessors: Mapping[Source, tuple[Pattern, tuple]],
        supply: int,
    ) -> int:
        """Push the bottleneck amount along the path to ``end``.

        ``predecessors`` maps each source to its supplying pattern and the source, if any, the flow is rerouted from.
        """
        forward_arcs, reverse_arcs, pending = [], [], (end,)
        while pending:
            (source,) = pending
            pattern, pending = predecessors[source]
            forward_arcs.append((source, pattern))
            reverse_arcs.extend((previous, pattern) for previous in pending)
        bottleneck = min(
            supply,
            self.wanted[end],
            *(self.suppliers[source][pattern] for source, pattern in reverse_arcs),
        )
        self.wanted[end] -= bottleneck
        for arcs, delta in ((forward_arcs, bottleneck), (reverse_arcs, -bottleneck)):
            for source, pattern in arcs:
                self.suppliers[source][pattern] += delta
        return bottleneck
